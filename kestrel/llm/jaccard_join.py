"""Join documents whose sets of word shingles are alike, with vertically partitioned overlap counts.

Documents with the same shingle set are one class, and classes are compared instead of documents. Pairs
worth counting come from min-hash bands. The shingles' global order, by hash, is cut into fragments; each
fragment's share of a pair's overlap is counted apart, and the shares are added up per pair. A document's
shingles and a popular partner's work are thereby spread over as many tasks as there are fragments.

Large groups of near copies are not compared pair by pair. Every class has a home: the best connected class
of its bands. All classes are compared with their home, and the shingles in which they differ from it are
kept. Two classes of one home that do not both reach the similarity with it can reach it with each other only
if they share enough of these differences, so they are compared only if they share one of the rarest and
enough of the rest occur in other classes. Copies with edits of their own share none. Classes of different homes are compared if they share a band and one of
their rarest shingles: two sets that agree in all but a few shingles cannot differ in all their rarest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.segments import SpanHashes, with_rows
from kestrel.llm.text import read_table
from kestrel.session import scratch_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# A pair at the limit misses all bands with a chance of (1 - 0.75^5)^48, about 2 in a million; at 0.8, 5 in 10^9.
BANDS, BAND_ROWS = 48, 5
FRAGMENTS = 4

_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 2**31, (BANDS * BAND_ROWS, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 2**32, (BANDS * BAND_ROWS, 1)).astype(np.uint32)
MIX = _random.integers(1, 2**63, (BANDS, BAND_ROWS + 1)).astype(np.uint64) | np.uint64(1)


def shingle_hashes(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles; A-Z count as a-z.

    A text of fewer words has its whole word sequence as its only shingle, and one without words has none.
    """
    data = np.frombuffer(b" ".join(text.encode("utf-8", "surrogatepass").lower().split()), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(data)]
    size = min(size, len(starts))
    return np.unique(SpanHashes(data)(starts[: len(starts) - size + 1], ends[size - 1 :]))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of min-hashes."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    for part in np.array_split(short, len(short) // 4096 + 1):
        least = np.minimum(least, (FACTORS * part + SHIFTS).min(1))
    rows = least.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = (rows * MIX[:, 1:]).sum(1, dtype=np.uint64) + MIX[:, 0]
    return ((keys ^ (keys >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, bands = [], [], []
        for text in batch["text"]:
            hashes = shingle_hashes(text.as_py())
            sizes.append(len(hashes))
            sets.append(int.from_bytes(blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True))
            bands.append(band_keys(hashes) if len(hashes) else [])
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            names=["row", "doc_id", "n_shingles", "class", "bands"],
        )


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch["text"]:
            hashes = shingle_hashes(text.as_py())
            cuts = np.searchsorted(hashes, [np.uint64(i * 2**64 // FRAGMENTS) for i in range(1, FRAGMENTS)])
            found += [part.view(np.int64) for part in np.split(hashes, cuts)]
        yield pa.RecordBatch.from_arrays(
            [batch["class"].take(pa.array(np.repeat(np.arange(len(batch)), FRAGMENTS))),
             pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(batch))), pa.array(found, pa.list_(pa.int64()))],
            names=["class", "fragment", "hashes"],
        )


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared = [
            len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True))
            for x, y in zip(batch["hashes_a"], batch["hashes_b"])
        ]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(shared, pa.int64())], names=["a", "b", "shared"])


def _with_fragments(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """One row for each of ``pairs`` (a, b) and fragment, with both classes' shingles."""
    side = lambda name: fragments.select(F.col("class").alias(name), "fragment", F.col("hashes").alias(f"hashes_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"])


def similar_pairs(pairs: DataFrame, fragments: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets reach the similarity; overlaps are counted per fragment."""
    size = lambda name: sizes.select(F.col("class").alias(name), F.col("n_shingles").alias(f"size_{name}"))
    sized = pairs.join(size("a"), "a").join(size("b"), "b").where(
        F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    )
    partial_counts = _with_fragments(sized.select("a", "b"), fragments).mapInArrow(_overlaps, "a long, b long, shared long")
    shared = partial_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    return shared.join(sized, ["a", "b"]).where(
        F.col("shared") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("shared")) * percent
    ).select("a", "b")


def _saved(frame: DataFrame, label: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _homes(lists: DataFrame) -> DataFrame:
    """The home of each class: the class that meets the most others in most of its bands, or that one's own home."""
    met = lists.groupBy("band").agg(F.count(F.lit(1)).alias("met"))
    known = lists.join(met, "band").groupBy("class").agg(F.sum("met").alias("met"))
    leaders = lists.join(known, "class").groupBy("band").agg(F.max(F.struct("met", "class")).alias("most"))
    votes = lists.join(leaders, "band").groupBy("class", "most").count()
    homes = _saved(votes.groupBy("class").agg(F.max(F.struct("count", "most")).alias("best")).select("class", F.col("best.most.class").alias("home")), "homes")
    for _ in range(2):
        onward = homes.where("class != home").select(F.col("class").alias("home"), F.col("home").alias("next"))
        homes = homes.join(onward, "home", "left").select("class", F.coalesce("next", "home").alias("home"))
    return _saved(homes, "homes")


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, missing, edits = [], [], []
        for x, y in zip(batch["hashes_a"], batch["hashes_b"]):
            home, own = x.values.to_numpy(), y.values.to_numpy()
            lost = np.setdiff1d(home, own, assume_unique=True)
            sizes.append(len(own))
            missing.append(len(lost))
            edits.append(np.r_[lost, np.setdiff1d(own, home, assume_unique=True)])
        yield pa.RecordBatch.from_arrays(
            [batch["b"], batch["a"], pa.array(sizes, pa.int64()), pa.array(missing, pa.int64()), pa.array(edits, pa.list_(pa.int64()))],
            names=["class", "home", "size", "missing", "edits"],
        )


def _compared_with_home(homes: DataFrame, fragments: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The differences of each class from its home, per fragment, and the verdict over all fragments.

    With m shingles missing and n added, classes A and B of home H have |H| - mA - mB + common shingles in
    their intersection, where common counts the differences they share. So they link only if
    (100 + percent) * common >= weight of B + gap of A, where weight = 100 m + percent n, and gap is what A
    lacks to the similarity with H: over 0 if it is too far, else the class is ``near``. The sum is the same
    with A and B exchanged.
    """
    pairs = homes.where("class != home").select(F.col("home").alias("a"), F.col("class").alias("b"))
    differing = _saved(
        _with_fragments(pairs, fragments).mapInArrow(_differences, "class long, home long, size long, missing long, edits array<long>"), "differences"
    )
    sums = differing.groupBy("class", "home").agg(
        F.sum("size").alias("size"), F.sum("missing").alias("missing"), F.sum(F.size("edits")).alias("edits")
    ).withColumn("added", F.col("edits") - F.col("missing"))
    shared = F.col("size") - F.col("added")
    verdicts = sums.select(
        "class", "home", "edits", (F.col("missing") * 100 + F.col("added") * percent).alias("weight"),
        ((F.col("size") + F.col("missing")) * percent - shared * 100).alias("gap"),
    ).withColumn("near", F.col("gap") <= 0)
    return differing, _saved(verdicts, "verdicts")


def _by_rarest_differences(differing: DataFrame, verdicts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one home, not both near it, that share a rare difference and have enough that can be common."""
    open_homes = verdicts.groupBy("home").agg(F.count(F.lit(1)).alias("n"), F.min("near").alias("all_near")).where("n > 1 AND NOT all_near")
    known = verdicts.join(open_homes.select("home"), "home", "left_semi").drop("home")
    rows = differing.select("class", "home", F.explode("edits").alias("shingle")).join(known, "class")
    counts = rows.groupBy("home", "shingle").agg(F.count(F.lit(1)).alias("met"), F.min("near").alias("all_near"))
    of_class = Window.partitionBy("class")
    # A partner's gap is over 0, so more than weight / (100 + percent) differences are common: the rest may be left out.
    rare = F.row_number().over(of_class.orderBy("met", "shingle")) <= F.col("edits") - F.floor(F.col("weight") / (100 + percent))
    most = F.sum(F.when(F.col("met") > 1, 100 + percent).otherwise(0)).over(of_class)
    keys = _saved(
        rows.join(counts, ["home", "shingle"]).withColumns({"rare": rare, "most": most})
        .where("met > 1 AND NOT all_near AND most > weight AND (rare OR NOT near)")
        .select("home", "shingle", "class", "near", "rare", "weight", "gap", "most"), "difference-keys",
    )
    # A class near the home meets all differences of those far from it; two far ones meet in their rarest.
    meets = F.when(F.col("rare"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    far = keys.where("NOT near").select("home", "shingle", F.explode(meets).alias("near"), F.col("class").alias("b"), F.col("gap").alias("gap_b"), F.col("most").alias("most_b"))
    met = keys.where("rare").withColumnRenamed("class", "a").join(far, ["home", "shingle", "near"])
    return met.where("(near OR a < b) AND weight + gap_b <= least(most, most_b)").select("a", "b").distinct()


def _still_apart(labelled: DataFrame) -> DataFrame:
    """The rows (band, class, home, label) of bands with more than one home and more than one component."""
    ends = [f(c).alias(f"{name}_{c}") for c in ("home", "label") for name, f in (("low", F.min), ("high", F.max))]
    apart = labelled.groupBy("band").agg(*ends).where("low_home != high_home AND low_label != high_label")
    return labelled.join(apart.select("band"), "band", "left_semi")


def _within_reach(left: DataFrame, fragments: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Leave out classes that cannot be similar to any other class of ``left`` in the same band.

    An overlap holds only shingles that both classes have. A class needs ``percent`` / (100 + ``percent``)
    of both sizes in common; if it has fewer shingles that occur in another class at all, even with the
    smallest class of the band, no partner can reach the limit.
    """
    open_classes = left.select("class").distinct()
    alone = (
        fragments.join(open_classes, "class", "left_semi").select("class", F.explode("hashes").alias("shingle"))
        .groupBy("shingle").agg(F.min("class").alias("class"), F.count(F.lit(1)).alias("n")).where("n = 1")
        .groupBy("class").agg(F.count(F.lit(1)).alias("alone"))
    )
    common = open_classes.join(classes, "class").join(alone, "class", "left").select(
        "class", "n_shingles", (F.col("n_shingles") - F.coalesce("alone", F.lit(0))).alias("common")
    )
    sized = _saved(left.join(common, "class"), "open-bands")
    smallest = sized.groupBy("band").agg(F.min("n_shingles").alias("smallest"))
    both = F.col("n_shingles") + F.greatest("smallest", F.col("n_shingles") * percent / 100)
    needed = sized.join(smallest, "band").withColumn("need", F.ceil(both * percent / (100 + percent)))
    return _still_apart(needed.where("common >= need").select("band", "class", "home", "label", "n_shingles", "need"))


def _by_rarest_shingles(left: DataFrame, fragments: DataFrame) -> DataFrame:
    """Each class of ``left`` with its rarest shingles, as (band, class, home, label) with the shingle as band.

    Of n shingles, of which a partner must have ``need``, the n - need + 1 rarest hold at least one that
    the partner has among its own rarest.
    """
    known = left.groupBy("class").agg(F.min("need").alias("need"), F.first("n_shingles").alias("n"), F.first("home").alias("home"), F.first("label").alias("label"))
    rows = fragments.join(known, "class").select("class", "home", "label", "n", "need", F.explode("hashes").alias("band"))
    counts = rows.groupBy("band").agg(F.count(F.lit(1)).alias("met"))
    rank = F.row_number().over(Window.partitionBy("class").orderBy("met", "band"))
    return rows.join(counts, "band").withColumn("rank", rank).where("rank <= n - need + 1 AND met > 1").select("band", "class", "home", "label")


def _class_labels(lists: DataFrame, fragments: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The component (class, label) of each class in ``lists`` (band, class)."""
    homes = _homes(lists)
    differing, verdicts = _compared_with_home(homes, fragments, percent)
    links = verdicts.where("near").select(F.col("home").alias("a"), F.col("class").alias("b")).union(
        similar_pairs(_by_rarest_differences(differing, verdicts, percent), fragments, classes, percent)
    )
    found = connected_components(links).withColumnRenamed("node", "class")
    labels = _saved(homes.join(found, "class", "left").select("class", "home", F.coalesce("label", "class").alias("label")), "labels")
    left = _saved(_within_reach(_still_apart(lists.join(labels, "class")), fragments, classes, percent), "open-bands")
    left = _saved(_still_apart(_by_rarest_shingles(left, fragments)), "rare-shingles")
    other = left.select("band", F.col("class").alias("b"), F.col("home").alias("home_b"), F.col("label").alias("label_b"))
    pairs = left.withColumnRenamed("class", "a").join(other, "band").where("a < b AND home != home_b AND label != label_b").select("a", "b").distinct()
    # Only components are joined further: the links inside them are done with.
    of = lambda name: labels.select(F.col("class").alias(name), F.col("label").alias(f"label_{name}"))
    across = similar_pairs(pairs, fragments, classes, percent).join(of("a"), "a").join(of("b"), "b")
    merged = connected_components(across.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
    return labels.join(merged.select(F.col("node").alias("label"), F.col("label").alias("merged")), "label", "left").select(
        "class", F.coalesce("merged", "label").alias("label")
    )


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links between similar shingle sets.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable by links), class (equal for equal
    shingle sets), row (a hash of doc_id and text) and kept (true for the smallest doc_id of each
    component), one row per input row. Two documents link when their intersection is at least
    ``percent`` of their union. A null text has no shingles and links with nothing, so its component is
    its own doc_id.
    """
    rows = with_rows(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = _saved(
        rows.mapInArrow(_describe, f"row long, doc_id {kind}, n_shingles long, class long, bands array<long>"), "shingle-sets"
    )
    shingled = described.where("n_shingles > 0")
    classes = _saved(shingled.groupBy("class").agg(F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles")), "shingle-classes")
    banded = shingled.join(classes.select("row"), "row", "left_semi").select("class", F.explode("bands").alias("band")).distinct()
    shared = shingled.select(F.explode("bands").alias("band"), "class").groupBy("band").agg(
        F.min("class").alias("low"), F.max("class").alias("high")
    ).where("low != high").select("band")
    lists = _saved(banded.join(shared, "band"), "bands")
    wanted = lists.select("class").distinct().join(classes, "class").select("row", "class")
    fragments = _saved(
        rows.join(wanted, "row").dropDuplicates(["row"]).select("doc_id", "text", "class").mapInArrow(_fragments, "class long, fragment int, hashes array<long>"),
        "shingle-fragments",
    )

    labels = _class_labels(lists, fragments, classes, percent)
    labelled = classes.select("class").join(labels, "class", "left").select("class", F.coalesce("label", "class").alias("label"))
    # The smallest document of each class, then of each component: no group is gathered.
    nulls_last = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("inf")))
    smallest = shingled.groupBy("class").agg(F.min("doc_id").alias("first"), F.min_by("row", nulls_last).alias("row"))
    components = smallest.join(labelled, "class").groupBy("label").agg(
        F.min("first").alias("component_id"), F.min_by("row", F.coalesce(F.col("first").cast("double"), F.lit(float("inf")))).alias("stays")
    )
    of_class = labelled.join(components, "label").select("class", "component_id", "stays")
    empty = F.col("n_shingles") == 0
    return described.join(of_class, "class", "left").select(
        "doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "class", "row", (empty | (F.col("row") == F.col("stays"))).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("row")
