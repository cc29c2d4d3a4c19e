"""Remove passages that repeat across or within documents, by super-k-mer partitioning.

A window is 35 consecutive words. Consecutive windows that share a minimiser travel as one packed string
to that minimiser's bucket, where sorting the windows counts them exactly. ``segments`` describes how the
strings are chosen and what keeps a frequent passage from filling one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.segments import Units, covered_units, without_repeats
from kestrel.llm.text import read_table

WIDTH = 35
GRAM = 8


def count_windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Sort the windows of each bucket and return the runs of those that occur more than once."""
    bucket, group = None, []
    for batch in batches:
        out: list[tuple] = []
        for key, digest, packed in zip(*(batch[c].to_pylist() for c in ("bucket", "digest", "packed"))):
            if key != bucket:
                out += _repeated(group, width)
                bucket, group = key, []
            group.append((digest, packed))
        yield _runs(out)
    yield _runs(_repeated(group, width))


def _repeated(group: list[tuple[bytes, bytes]], width: int) -> Iterator[tuple[bytes, int, int]]:
    windows = []
    for n, (_, packed) in enumerate(group):
        spaces = [-1, *(i for i, byte in enumerate(packed) if byte == 32), len(packed)]
        windows += [(packed[spaces[i] + 1 : spaces[i + width]], n, i) for i in range(len(spaces) - width)]
    windows.sort()
    again = {place for a, b in zip(windows, windows[1:]) if a[0] == b[0] for place in (a[1:], b[1:])}
    low = last = None
    for n, i in sorted(again):
        if last != (n, i - 1):
            if last:
                yield group[last[0]][0], low, last[1]
            low = i
        last = (n, i)
    if last:
        yield group[last[0]][0], low, last[1]


def _runs(rows: Iterator[tuple] | list[tuple]) -> pa.RecordBatch:
    digest, low, high = zip(*rows) if (rows := list(rows)) else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(digest, pa.binary()), pa.array(low, pa.int32()), pa.array(high, pa.int32())], names=["digest", "low", "high"]
    )


def report_words(text: str, runs: list[dict] | None, width: int) -> tuple[int, int, str, str]:
    words = text.encode("utf-8", "surrogatepass").split()
    kept = words
    if runs:
        covered = covered_units(runs, len(words), width)
        kept = [word for word, gone in zip(words, covered.tolist()) if not gone]
    clean = b" ".join(kept)
    return len(words), len(words) - len(kept), sha256(clean).hexdigest(), clean.decode("utf-8", "surrogatepass")


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Each text of ``docs`` (doc_id, text) without the words of any window that starts elsewhere too.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept_text (kept words joined by one space). All
    occurrences go, the first included, and windows are judged on the input. A null text has no words. A
    text of fewer than ``width`` words is kept. Identical rows are occurrences of each other.
    """
    units = Units(words=True, width=width, gram=min(GRAM, width))
    return without_repeats(
        docs, units, partial(count_windows, width=width), partial(report_words, width=width),
        "n_words long, n_removed long, kept_sha256 string, kept_text string",
    )


def documents_without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when repeated passages are gone."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")
