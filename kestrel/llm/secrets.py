"""Find secrets in texts: known forms by pattern, and unknown ones because they look random.

A battery of tests asks whether a token could be random output in its encoding: chi-squared uniformity of
its alphabet, the number of runs above and below the alphabet's middle, and the correlation of
neighbouring symbols. Ordinary identifiers and numbers fail at least one. How small a p-value must be to
call a token ordinary is set per encoding and length by a false-discovery rule over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.text import read_table, text_or_empty

# (kind, pattern, group whose length counts, its least length)
FORMS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
# A token to test: letters and digits mixed, long enough for the tests to tell.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+={0,2}"
# Encodings from the narrowest: name, pattern of the whole token, its symbols in order of value.
ENCODINGS = (
    ("hex", r"^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base64", r"^", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
LENGTH_STEP = 8
LONGEST_CLASS = 16
FALSE_DISCOVERY_RATE = 0.05
P_BINS_PER_DECADE = 4
LEAST_DECADES = 30


def pattern_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches that do not overlap, as structs (start, rank, end, kind) in code points.

    Spark returns matches and the text between them but not their places, which are the running sums of
    both lengths.
    """
    rank = [k for k, *_ in FORMS].index(kind) if kind in {k for k, *_ in FORMS} else len(FORMS)
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    empty = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)")
    walk = F.aggregate(
        F.sequence(F.lit(0), F.size(found) - 1),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda state, i: _step(state, F.get(gaps, i), F.get(found, i), F.get(counted, i), least, rank, kind),
        lambda state: state["spans"],
    )
    return F.when(F.size(found) > 0, walk).otherwise(empty)


def _step(state: Column, gap: Column, match: Column, counted: Column, least: int, rank: int, kind: str) -> Column:
    start = state["at"] + F.length(gap)
    end = start + F.length(match)
    span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
    spans = F.when(F.length(counted) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
    return F.struct(end.alias("at"), spans.alias("spans"))


def upper_tail(z: Column) -> Column:
    """P(Z > z) of the normal distribution, by a logistic curve that is within 0.0002 of it."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * F.pow(z, F.lit(3.0)), F.lit(300.0))))


def randomness_p(token: Column, symbols: str) -> Column:
    """The smallest p-value of the three tests, times three, that the token is uniform random symbols."""
    size, n = float(len(symbols)), F.length(token).cast("double")
    values = F.transform(F.split(token, ""), lambda c: (F.instr(F.lit(symbols), c) - 1).cast("double"))
    counts = F.transform(F.array_distinct(F.split(token, "")), lambda c: n - F.length(F.replace(token, c, F.lit(""))))
    total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, x: a + x)
    chi = size / n * total(F.transform(counts, lambda c: c * c)) - n
    free = size - 1
    uniform = upper_tail((F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5)
    pairs = F.zip_with(F.slice(values, F.lit(1), F.length(token) - 1), F.slice(values, F.lit(2), F.length(token) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    middle = (size - 1) / 2
    changes = total(F.transform(pairs, lambda p: F.when((p["a"] > middle) != (p["b"] > middle), 1.0).otherwise(0.0)))
    runs = 2 * upper_tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    spread = (size * size - 1) / 12
    lagged = total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))) / spread
    serial = 2 * upper_tail(F.abs(lagged) / F.sqrt(n - 1))
    return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))


def tested_tokens(text: Column) -> Column:
    """The tokens of a text with their places, encoding, length class and p-value."""
    spans = pattern_spans(text, "random", TOKEN, 0, 20)
    return F.transform(spans, lambda span: _tested(span, F.substring(text, span["start"] + 1, span["end"] - span["start"])))


def _tested(span: Column, token: Column) -> Column:
    body = F.regexp_replace(F.translate(token, "-_", "+/"), "=+$", "")
    name, p = F.lit(None), F.lit(None)
    for encoding, pattern, symbols in reversed(ENCODINGS):
        fits = token.rlike(pattern)
        name = F.when(fits, encoding).otherwise(name)
        p = F.when(fits, randomness_p(F.lower(body) if encoding == "hex" else body, symbols)).otherwise(p)
    length = F.least(F.floor(F.length(body) / LENGTH_STEP), F.lit(LONGEST_CLASS))
    return F.struct(span.alias("span"), F.concat(name, F.lit(":"), length).alias("class"), p.alias("p"))


def ordinary_limits(tokens: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[str, float]:
    """For each class of encoding and length, the p-value up to which a token is called ordinary.

    Benjamini and Hochberg's rule over all tokens of a class, on p-values binned by size, so that only one
    row per class and bin is ordered. Long tokens, on which the tests are sharp, get a wider limit where
    many of them fail; the result has one number for each of the few dozen classes.
    """
    bins = F.least(F.floor(-F.log10(F.greatest("p", F.lit(1e-300))) * P_BINS_PER_DECADE), F.lit(LEAST_DECADES * P_BINS_PER_DECADE))
    counted = tokens.groupBy("class", bins.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    small_first = Window.partitionBy("class").orderBy(F.col("bin").desc())
    edge = F.pow(F.lit(10.0), -F.col("bin") / P_BINS_PER_DECADE)
    passed = counted.select(
        "class", edge.alias("edge"), F.sum("n").over(small_first).alias("rank"), F.sum("n").over(Window.partitionBy("class")).alias("all")
    ).where(F.col("edge") * F.col("all") <= rate * F.col("rank"))
    return {row["class"]: row["edge"] for row in passed.groupBy("class").agg(F.max("edge").alias("edge")).collect()}


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Spans of secrets in each text of ``docs`` (doc_id, text): doc_id, base, random.

    ``base`` and ``random`` are arrays of (start, rank, end, kind) in code points, end exclusive: matches
    of the known forms, and tokens that the tests do not tell from random output and that no known form
    covers. A null text counts as empty and has none. The corpus is read twice, once for the limits, and
    nothing is shuffled but the counts.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    tokens = rows.where(F.col("text").rlike(TOKEN)).select(F.explode(tested_tokens(F.col("text"))).alias("t")).select("t.class", "t.p")
    limits = ordinary_limits(tokens, rate)
    base = F.array_sort(F.concat(*(pattern_spans(F.col("text"), *form) for form in FORMS)))
    found = rows.select("doc_id", "text", base.alias("base"))
    tested = F.when(F.col("text").rlike(TOKEN), tested_tokens(F.col("text")))

    def random_looking(token: Column) -> Column:
        most = F.lit(0.0)
        for name, edge in limits.items():
            most = F.when(token["class"] == name, edge).otherwise(most)
        covered = F.exists("base", lambda b: (b["start"] < token["span"]["end"]) & (token["span"]["start"] < b["end"]))
        return (token["p"] > most) & ~covered

    random = F.transform(F.filter("tested", random_looking), lambda t: t["span"])
    return found.withColumn("tested", tested).select(
        "doc_id", "base", F.coalesce(random, F.expr("slice(base, 1, 0)")).alias("random")
    )


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and place the secrets of every document, without repeating them."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    count_of = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count_of(kind).alias(f"n_{kind}") for kind, *_ in FORMS),
        F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
        joined_spans(F.array_sort(F.concat("base", "random"))).alias("spans"),
    )
