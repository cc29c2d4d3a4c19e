"""Mix sources to target weights with a low-discrepancy schedule of equal-word blocks.

Every source's documents are shuffled, laid end to end and cut into blocks of equally many words. A
schedule of slots decides which source comes next: slot i takes the golden-ratio point frac(i * phi), and
the source whose interval of the cumulative weights holds that point. Any stretch of the schedule is then
close to the target weights. The r-th slot of a source takes the source's r-th block, starting over when
its blocks are used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.running import running_before
from kestrel.llm.text import WORD, read_table, row_key, text_or_empty, word_count
from kestrel.session import scratch_path

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
# Consecutive slots, or documents, that one window numbers at once.
CHUNK_ROWS = 8192
# Cells of the unit interval through which a point finds its source by an equality join.
CELLS = 4096
# The golden ratio's fractional part in units of 2^-31; the product of two such numbers fits a long.
PERIOD = 2**31
GOLDEN = 1327217885


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: the weights' share of all words, at most ``max_repeats`` of its own.

    ``sizes`` has source and size. Sources in code point order, null last, take the weights in turn. What a
    capped source leaves is shared among the others by weight until none is above its cap. Sorted by cap
    per weight, the capped sources come first, so running sums find them without iterating. The windows
    without partitions run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = per_source.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight")
    ).withColumn("cap", F.col("source_size") * float(max_repeats))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    capped = weighted.withColumn("capped", F.col("cap") <= level * F.col("weight"))
    free = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0)
    )
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least(F.col("cap"), F.col("weight") * left / free))
    return capped.select("source", "source_size", target.alias("target"))


def slot_plan(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many blocks and slots each source has, and its interval of the unit line.

    The slots of a source hold exactly its target: all blocks as often as they fit, then the first
    ``rest`` words once more.
    """
    whole = F.col("source_size") > 0
    quota = F.round("target").cast("long")
    counted = targets.where(whole).select(
        "source",
        F.ceil(F.col("source_size") / block_words).alias("blocks"),
        F.expr(f"{_sql_long('target')} div source_size").alias("rounds"),
        (quota % F.col("source_size")).alias("rest"),
    ).withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    total = F.sum("slots").over(Window.partitionBy())
    return counted.withColumn("high", F.sum("slots").over(order) / total).withColumn(
        "low", F.coalesce(F.lag("high").over(order), F.lit(0.0))
    )


def _sql_long(column: str) -> str:
    return f"cast(round({column}) as bigint)"


def schedule(plan: DataFrame, slots: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots in order: position, source, block, and how many words of the block are taken.

    A source that the points serve a few slots short gets the missing ones at the places where even
    spacing puts them; slots beyond a source's number are left out.
    """
    point = (F.col("id") % PERIOD * GOLDEN % PERIOD) / float(PERIOD)
    points = plan.sparkSession.range(slots).select("id", point.alias("point"))
    cells = plan.select(
        "source", "low", "high",
        F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"),
    )
    placed = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell")
        .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("id", "source", F.floor(F.col("id") / CHUNK_ROWS).alias("chunk"))
    )
    ranked = running_before(placed.withColumn("one", F.lit(1)), "source", "one", [F.col("id")]).select("id", "source", "before")
    served = placed.groupBy("source").agg(F.count(F.lit(1)).alias("served"))
    matched = F.col("p.source").eqNullSafe(F.col("o.source"))
    missing = (
        plan.alias("p").join(served.alias("o"), matched, "left")
        .withColumn("served", F.coalesce("served", F.lit(0)))
        .where(F.col("served") < F.col("slots"))
        .select("p.source", "slots", F.explode(F.sequence(F.col("served"), F.col("slots") - 1)).alias("before"))
        .select(((F.col("before") + 0.5) / F.col("slots") * slots).alias("id"), "source", "before")
    )
    every = ranked.select(F.col("id").cast("double").alias("id"), "source", "before").unionByName(missing)
    last = F.col("rounds") * F.col("blocks")
    taken = F.when(F.col("before") < last, F.lit(block_words)).otherwise(
        F.least(F.lit(block_words), F.col("rest") - (F.col("before") - last) * block_words)
    )
    return (
        every.alias("o").join(plan.alias("p"), matched)
        .where(F.col("before") < F.col("slots"))
        .select(F.col("id").alias("position"), "p.source", (F.col("before") % F.col("blocks")).alias("block"), taken.alias("words"))
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan the mix of ``docs`` (doc_id, source, text) and return (sizes, targets, pieces).

    ``sizes`` has one row per input row (row, document, doc_id, source, size; document hashes doc_id and text), ``targets`` one per source, and
    ``pieces`` one per piece of a document that a slot takes: position (order in the mix), row, first
    (its first word, from 0) and words. A null text has no words; a document without words is in no
    piece. Null is a source of its own. Repeated rows are documents of their own. Sizes are written once
    to the session's checkpoint folder, so that the texts are read a single time.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "mix-sizes")
    docs.select(
        F.monotonically_increasing_id().alias("row"), row_key().alias("document"), "doc_id", "source", word_count(text_or_empty()).alias("size")
    ).write.parquet(path)
    sizes = spark.read.parquet(path)
    targets = source_targets(sizes, weights, max_repeats)
    plan = slot_plan(targets, block_words)
    counted = plan.agg(F.sum("slots")).first()[0] or 0
    chunks = max(1, sizes.count() // CHUNK_ROWS)
    shuffled = F.xxhash64("doc_id", F.lit("mix"))
    laid = running_before(
        sizes.where("size > 0").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks))), "source", "size",
        [shuffled, F.col("doc_id"), F.col("row")],
    )
    end = F.col("before") + F.col("size")
    in_blocks = laid.select(
        "row", "source", "size", "before",
        F.explode(F.sequence(F.floor(F.col("before") / block_words), F.floor((end - 1) / block_words))).alias("block"),
    )
    start = F.greatest(F.col("before"), F.col("d.block") * block_words)
    stop = F.least(F.col("before") + F.col("size"), F.col("d.block") * block_words + F.col("words"))
    pieces = (
        in_blocks.alias("d").join(
            schedule(plan, counted, block_words).alias("s"),
            (F.col("d.block") == F.col("s.block")) & F.col("d.source").eqNullSafe(F.col("s.source")),
        )
        .where(stop > start)
        .select("position", "row", (start - F.col("before")).alias("first"), (stop - start).alias("words"))
    )
    return sizes, targets, pieces


def mixed_words(docs: DataFrame, **options) -> DataFrame:
    """Words that the mix takes from each document: doc_id, size, source_size, target, taken, document."""
    sizes, targets, pieces = mix_sources(docs, **options)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return (
        sizes.join(taken, "row", "left").alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "document")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix uses every document's words."""
    return mixed_words(read_table(spark, tables_dir, "documents")).drop("document")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix uses them: each as many times as it is taken, with its columns.

    The last time may take only the first words of a document, joined by one space; at most one document
    of each source is cut. Documents that the mix does not take are left out.
    """
    taken = mixed_words(docs, **options).groupBy("document").agg(F.sum("taken").alias("taken"), F.first("size").alias("size")).where("taken > 0")
    whole, rest = F.expr("taken div size"), F.col("taken") % F.col("size")
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), rest.cast("int")), " ")
    uses = F.concat(F.array_repeat(F.lit(True), whole.cast("int")), F.array_repeat(F.lit(False), F.when(rest > 0, 1).otherwise(0)))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text", row_key().alias("document")).join(taken, "document").dropDuplicates(["document"])
    used = rows.select("doc", F.explode(uses).alias("whole"), F.when(rest > 0, part).alias("part"))
    text = F.when(F.col("whole"), F.col("doc.text")).otherwise(F.col("part"))
    return used.select(*((text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns))
