"""Find windows of a text that start anywhere else in the corpus, by routing text to where its copies go.

A window is ``width`` consecutive units (words or bytes). Each window picks its minimiser: of the short
grams inside it, the one with the smallest hash. Equal windows pick equal minimisers, so comparing
windows of one minimiser finds every repeat. Consecutive windows with the same minimiser form a segment,
which is kept, counted and sent as one string.

The steps, each of which moves only what the one before it left over:

1. Minimisers that occur once in the corpus are dropped by their 64-bit hash. Most text ends here.
2. Segments are counted by the 128-bit digest of their string. Of equal segments, all windows repeat, and
   one of them stands for all.
3. Where one minimiser has several different segments, the strings of these travel to its bucket, in
   which the caller's counting method compares their windows. A minimiser with too many for one bucket
   has its windows counted by digest instead, in a grouped count that no passage can crowd.
4. The repeated windows are added up per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import row_key, text_or_empty
from kestrel.session import scratch_path

BASE = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text hashed at once in a task; a longer document is hashed on its own.
BLOCK_BYTES = 1 << 21
# Different segments of one minimiser that a bucket takes. Beyond that their windows are counted by digest.
CROWDED = 20_000
# Windows that a task hands on at once when it lists them one by one.
LISTED_WINDOWS = 1 << 17


@dataclass(frozen=True)
class Units:
    """How texts are cut: ``width`` units a window, ``gram`` units a minimiser."""

    words: bool
    width: int
    gram: int

    def normalise(self, text: str) -> bytes:
        """The bytes that are compared: words joined by single spaces, or the text as it is."""
        data = text.encode("utf-8", "surrogatepass")
        return b" ".join(data.split()) if self.words else data

    def bounds(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the units of normalised bytes start and end."""
        if not self.words:
            places = np.arange(len(data) + 1)
            return places[:-1], places[1:]
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        spaces = np.flatnonzero(data == 32)
        return np.r_[0, spaces + 1], np.r_[spaces, len(data)]


class SpanHashes:
    """64-bit hashes of any spans of a byte array, from one running polynomial sum."""

    powers = inverses = np.ones(1, np.uint64)
    letters = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            size = max(len(data), BLOCK_BYTES) + 1
            inverse = np.uint64(pow(int(BASE), -1, 2**64))
            SpanHashes.powers, SpanHashes.inverses = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, x, np.uint64)]) for x in (BASE, inverse)
            )
        self.sums = np.r_[np.uint64(0), np.cumsum(self.letters[data] * self.powers[: len(data)], dtype=np.uint64)]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, from running minima of blocks in both directions."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def segments_of(texts: list[bytes], units: Units) -> tuple[np.ndarray, ...]:
    """The segments of some normalised texts: text, first window, windows, minimiser hash, start and end byte.

    Bytes count from the start of the joined texts. Of equal hashes in a window the leftmost counts.
    """
    data = np.frombuffer(b" ".join(texts) if units.words else b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts]) + units.words
    text_starts = np.r_[0, np.cumsum(lengths)]
    starts, ends = units.bounds(data)
    none = np.zeros(0, np.int64)
    if len(starts) < units.width:
        return (none,) * 6
    first_units = np.searchsorted(starts, text_starts)
    grams = SpanHashes(data)(starts[: len(starts) - units.gram + 1], ends[units.gram - 1 :])
    place_bits = np.uint64(len(grams).bit_length())
    mask = (np.uint64(1) << place_bits) - np.uint64(1)
    ranked = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64)
    chosen = (sliding_minimum(ranked, units.width - units.gram + 1) & mask).astype(np.int64)
    windows = np.arange(len(chosen))
    owner = np.searchsorted(first_units, windows, "right") - 1
    inside = windows + units.width <= first_units[owner + 1]
    fresh = np.r_[True, (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])]
    # The windows of a text that run into the next one come last in it, so dropping them leaves runs whole.
    windows, owner, chosen, fresh = windows[inside], owner[inside], chosen[inside], fresh[inside]
    if not len(windows):
        return (none,) * 6
    fresh[0] = True
    begin = np.flatnonzero(fresh)
    count = np.diff(np.r_[begin, len(windows)])
    first = windows[begin]
    return (
        owner[begin], first - first_units[owner[begin]], count, grams[chosen[begin]].view(np.int64),
        starts[first], ends[first + count + units.width - 2],
    )


def text_blocks(batch: pa.RecordBatch, units: Units) -> Iterator[tuple[int, list[bytes]]]:
    """The normalised texts of a batch in blocks of bounded size, each with the row it starts at."""
    block, size, first = [], 0, 0
    for i, text in enumerate(batch["text"]):
        data = units.normalise(text.as_py())
        if block and size + len(data) > BLOCK_BYTES:
            yield first, block
            block, size, first = [], 0, i
        block.append(data)
        size += len(data) + 1
    if block:
        yield first, block


def _minimisers(batches: Iterator[pa.RecordBatch], units: Units) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_blocks(batch, units):
            yield pa.RecordBatch.from_arrays([pa.array(segments_of(texts, units)[3])], names=["minimiser"])


def _segments(batches: Iterator[pa.RecordBatch], units: Units) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_blocks(batch, units):
            owner, first, count, minimiser, start, end = segments_of(texts, units)
            joined = (b" " if units.words else b"").join(texts)
            digests = [blake2b(joined[s:e], digest_size=16).digest() for s, e in zip(start.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(pa.array(row + owner)), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
                 pa.array(minimiser), pa.array(digests, pa.binary())],
                names=["row", "first", "windows", "minimiser", "digest"],
            )


def _strings(batches: Iterator[pa.RecordBatch], units: Units) -> Iterator[pa.RecordBatch]:
    """Cut the wanted segments out of each text."""
    for batch in batches:
        out: list[tuple] = []
        for text, wanted in zip(batch["text"], batch["wanted"]):
            data = units.normalise(text.as_py())
            starts, ends = units.bounds(np.frombuffer(data, np.uint8))
            for s in wanted.as_py():
                out.append((s["minimiser"], s["digest"], data[starts[s["first"]] : ends[s["first"] + s["windows"] + units.width - 2]]))
        bucket, digest, packed = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket, pa.int64()), pa.array(digest, pa.binary()), pa.array(packed, pa.binary())], names=["bucket", "digest", "packed"]
        )


def _windows(batches: Iterator[pa.RecordBatch], units: Units) -> Iterator[pa.RecordBatch]:
    """List every window of the wanted segments of each text by the two halves of its 128-bit digest."""
    digests: list[bytes] = []
    segments: list[tuple[int, int, int]] = []

    def listed() -> pa.RecordBatch:
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        row, first, count = np.array(segments, np.int64).reshape(-1, 3).T
        place = np.arange(len(digests)) - np.repeat(np.cumsum(count) - count, count)
        digests.clear()
        segments.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), pa.array(np.repeat(row, count)),
             pa.array(np.repeat(first, count).astype(np.int32)), pa.array(place.astype(np.int32))],
            names=["left", "right", "row", "first", "place"],
        )

    for batch in batches:
        for row, text, wanted in zip(batch["row"].to_pylist(), batch["text"], batch["wanted"]):
            data = units.normalise(text.as_py())
            starts, ends = units.bounds(np.frombuffer(data, np.uint8))
            for s in wanted.as_py():
                first, count = s["first"], s["windows"]
                begin, end = starts[first : first + count].tolist(), ends[first + units.width - 1 :][:count].tolist()
                digests += [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(begin, end)]
                segments.append((row, first, count))
                if len(digests) >= LISTED_WINDOWS:
                    yield listed()
    yield listed()


def _count_listed(docs: DataFrame, kinds: DataFrame, units: Units) -> DataFrame:
    """Runs of repeated windows (digest, low, high) of the segments ``kinds``, however many share a text.

    Copies of a window are added up where they are listed, so only their count travels. What is left over
    are the windows that occur once, each with its place; the gaps between these are the repeated runs.
    """
    single = (
        _with_wanted(docs, kinds).mapInArrow(partial(_windows, units=units), "left long, right long, row long, first int, place int")
        .groupBy("left", "right")
        .agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("row"), F.min("first").alias("first"), F.min("place").alias("place"))
        .where("n = 1")
        .groupBy("row", "first").agg(F.array_sort(F.collect_list("place")).alias("single"))
    )
    places = F.coalesce("single", F.array().cast("array<int>"))
    gaps = F.transform(
        F.concat(places, F.array("windows")),
        lambda end, i: F.struct((F.coalesce(F.get(places, i - 1), F.lit(-1)) + 1).alias("low"), (end - 1).alias("high")),
    )
    return (
        kinds.join(single, ["row", "first"], "left")
        .select("digest", F.explode(F.filter(gaps, lambda gap: gap["low"] <= gap["high"])).alias("gap"))
        .select("digest", "gap.low", "gap.high")
    )


def _with_wanted(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """The documents whose texts stand for some of the segments ``kinds``, each with the list of these.

    All columns of ``docs`` stay, so that every join on ``row`` can share one shuffle of the texts.
    """
    wanted = kinds.groupBy("row").agg(F.collect_list(F.struct("minimiser", "digest", "first", "windows")).alias("wanted"))
    return docs.join(wanted, "row")


def repeated_windows(docs: DataFrame, units: Units, count_bucket: Callable) -> DataFrame:
    """Runs of repeated windows per row of ``docs`` (row, doc_id, text): row, runs (array of first, last window).

    ``count_bucket`` is the mapInArrow function that compares the strings of a bucket, at most CROWDED
    different ones. It gets bucket, digest and packed, sorted by bucket, and returns digest, low and high:
    runs of windows of the digest's segment that also start in another string. Rows without repeats are
    left out.
    """
    spark = docs.sparkSession
    texts = docs.select("row", "text")
    shared = (
        texts.mapInArrow(partial(_minimisers, units=units), "minimiser long")
        .groupBy("minimiser").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("minimiser")
    )
    path = scratch_path(spark, "segments")
    found_schema = "row long, first int, windows int, minimiser long, digest binary"
    texts.mapInArrow(partial(_segments, units=units), found_schema).join(shared, "minimiser", "left_semi").write.parquet(path)
    found = spark.read.parquet(path)
    kinds = found.groupBy("minimiser", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min("row").alias("row"), F.min_by("first", "row").alias("first"), F.min("windows").alias("windows")
    )
    variants = kinds.groupBy("minimiser").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    varied = kinds.join(variants, "minimiser")
    partly = (
        _with_wanted(docs, varied.where(F.col("variants") <= CROWDED))
        .mapInArrow(partial(_strings, units=units), "bucket long, digest binary, packed binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(count_bucket, "digest binary, low int, high int")
    )
    listed = _count_listed(docs, varied.where(F.col("variants") > CROWDED), units)
    wholly = kinds.where("n > 1").select("digest", F.lit(0).alias("low"), (F.col("windows") - 1).alias("high"))
    per_digest = wholly.union(partly).union(listed).groupBy("digest").agg(F.collect_set(F.struct("low", "high")).alias("runs"))
    return (
        found.select("row", "first", "digest").join(per_digest, "digest")
        .select("row", F.explode("runs").alias("run"), "first")
        .groupBy("row")
        .agg(F.collect_list(F.struct((F.col("first") + F.col("run.low")).alias("first"), (F.col("first") + F.col("run.high")).alias("last"))).alias("runs"))
    )


def covered_units(runs: list[dict] | None, n: int, width: int) -> np.ndarray:
    """Which of ``n`` units the windows of some runs cover."""
    edges = np.zeros(n + 1, np.int64)
    for run in runs or ():
        edges[run["first"]] += 1
        edges[run["last"] + width] -= 1
    return np.cumsum(edges[:-1]) > 0


def with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as row, doc_id, text, with null texts as empty ones.

    Identical rows share their ``row``; each of them still counts as an occurrence of its windows.
    """
    return docs.select(row_key().alias("row"), "doc_id", text_or_empty().alias("text"))


def without_repeats(docs: DataFrame, units: Units, count_bucket: Callable, report: Callable, columns: str) -> DataFrame:
    """Apply ``report`` to every document of ``docs`` (doc_id, text) and its runs of repeated windows.

    ``report`` takes the text and the runs (or None) and returns the values of ``columns``, a schema string.
    The result has doc_id and those columns, one row per input row.
    """
    rows = with_rows(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = [c.split()[0] for c in columns.split(", ")]

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [report(text.as_py(), runs.as_py()) for text, runs in zip(batch["text"], batch["runs"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*found))] if found else [batch["doc_id"]] * (len(names) + 1), names=["doc_id", *names])

    runs = repeated_windows(rows, units, count_bucket)
    return rows.join(runs, "row", "left").select("doc_id", "text", "runs").mapInArrow(reports, f"doc_id {kind}, {columns}")
