"""Remove long byte strings that repeat, with a logarithmic family of suffix arrays.

Text meets its copies in the buckets that ``segments`` describes. There, every new batch of strings gets a
suffix array, which is merge-scanned against the arrays of the levels already there, so each pair of equal
strings is met once. Levels of about equal size are merged, so there are only logarithmically many. A
suffix matters up to its first 400 bytes and only equality counts, so the arrays are sorted by a hash of
that prefix instead of letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.segments import BLOCK_BYTES, SpanHashes, Units, covered_units, without_repeats
from kestrel.llm.text import read_table

WIDTH = 400
GRAM = 32


class SuffixLevels:
    """Suffix arrays of growing size: rows are (prefix hash, string, offset, repeated), sorted by hash."""

    def __init__(self):
        self.levels: list[list[np.ndarray]] = []

    def add(self, hashes: np.ndarray, strings: np.ndarray, offsets: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        new = [hashes[order], strings[order], offsets[order], np.zeros(len(order), bool)]
        twins = new[0][1:] == new[0][:-1]
        new[3][1:] |= twins
        new[3][:-1] |= twins
        for level in self.levels:
            at = np.searchsorted(level[0], new[0])
            met = level[0][np.minimum(at, len(level[0]) - 1)] == new[0]
            new[3] |= met
            level[3][at[met]] = True
        self.levels.append(new)
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            larger, smaller = self.levels[-2:]
            both = [np.concatenate(pair) for pair in zip(larger, smaller)]
            order = np.argsort(both[0], kind="stable")
            self.levels[-2:] = [[column[order] for column in both]]

    def take_before(self, string: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out all suffixes of strings below a number; return the repeated ones as (string, offset)."""
        done = [[column[level[1] < string] for column in level] for level in self.levels]
        left = [[column[level[1] >= string] for column in level] for level in self.levels]
        self.levels = [level for level in left if len(level[0])]
        strings, offsets = (np.concatenate([np.zeros(0, np.int64), *(level[i][level[3]] for level in done)]) for i in (1, 2))
        order = np.lexsort((offsets, strings))
        return strings[order], offsets[order]


def scan_buckets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Return the runs of repeated windows of each string; strings leave the index when their bucket ends."""
    levels, open_strings, first_open = SuffixLevels(), [], 0

    def finish(before: int) -> pa.RecordBatch:
        nonlocal open_strings, first_open
        strings, offsets = levels.take_before(before)
        fresh = np.r_[True, (np.diff(strings) != 0) | (np.diff(offsets) != 1)][: len(strings)]
        begin = np.flatnonzero(fresh)
        end = np.r_[begin[1:], len(strings)][: len(begin)] - 1
        digests = [open_strings[s - first_open] for s in strings[begin].tolist()]
        open_strings, first_open = open_strings[before - first_open :], before
        return pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(offsets[begin].astype(np.int32)), pa.array(offsets[end].astype(np.int32))],
            names=["digest", "low", "high"],
        )

    for batch in batches:
        lengths = np.array([len(x) for x in batch["packed"].to_pylist()], np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // BLOCK_BYTES)) + 1
        for part in (batch.slice(a, b - a) for a, b in zip([0, *cuts], [*cuts, len(batch)]) if b > a):
            packed = part["packed"].to_pylist()
            sizes = np.array([len(x) for x in packed], np.int64)
            counts = sizes - width + 1
            string = np.repeat(np.arange(len(packed)), counts)
            offset = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = (np.cumsum(sizes) - sizes)[string] + offset
            hashes = SpanHashes(np.frombuffer(b"".join(packed), np.uint8))(start, start + width)
            first = first_open + len(open_strings)
            levels.add(hashes, first + string, offset)
            open_strings += part["digest"].to_pylist()
            buckets = part["bucket"].to_numpy()
            # The last bucket may go on in the next batch.
            if (buckets != buckets[-1]).any():
                yield finish(first + int(np.flatnonzero(buckets != buckets[-1])[-1]) + 1)
    yield finish(first_open + len(open_strings))


def report_bytes(text: str, runs: list[dict] | None, width: int) -> tuple[int, int, int, str, bytes]:
    data = text.encode("utf-8", "surrogatepass")
    if not runs:
        return len(data), 0, 0, sha256(data).hexdigest(), data
    gone = covered_units(runs, len(data), width)
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return len(data), int(gone.sum()), int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum()), sha256(kept).hexdigest(), kept


def remove_repeated_strings(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Each text of ``docs`` (doc_id, text) without the bytes of any ``width``-byte string that starts elsewhere too.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), kept_sha256 and kept (UTF-8 bytes; a cut may
    fall inside a character). All occurrences go, the first included, and strings are judged on the input.
    A null text is empty. A text shorter than ``width`` is kept. Identical rows are occurrences of each other.
    """
    units = Units(words=False, width=width, gram=min(GRAM, width))
    return without_repeats(
        docs, units, partial(scan_buckets, width=width), partial(report_bytes, width=width),
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
    )


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when repeated strings are gone."""
    return remove_repeated_strings(read_table(spark, tables_dir, "documents")).drop("kept")
