"""Group spelling variants: link each word to the much more frequent word that is one letter away.

Two tries hold the vocabulary, one of the words and one of the reversed words. A word is cut at each of its
positions into a prefix, which is a node of the first trie, and a suffix, which is a node of the second. The cut
either leaves nothing out or skips one letter. Words that meet at the same pair of nodes differ exactly there: two
that skip a letter have one replaced, and one that skips a letter has it inserted in the one that doesn't.

A node's number is derived from its parent's number and its letter, so every task numbers the same node alike
and no dictionary of nodes is built or joined. At a pair of nodes there is at most one word that skips nothing,
and one for each letter of the alphabet that skips one, so no group grows with the data.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.text import read_table
from kestrel.operators.ordering import with_global_position
from kestrel.session import checkpoint_root, scratch_path

MIN_LENGTH = 7
MIN_COUNT = 2
# A word's form is at least this many times as frequent as the word.
FORM_RATIO = 10
# One word in this many loses a letter before the words are counted.
TYPO_EVERY = 31
# Node numbers are below this prime; a pair of nodes is therefore told from any other by 122 bits.
PRIME, FORWARD, BACKWARD = 2**61 - 1, 1_117_893_427_561_027_403, 842_502_087_911_404_279
# What a word leaves out at a pair of nodes: nothing, a letter, or a letter equal to the one before it. Leaving
# out any letter of a run of equal ones gives the same word, so only the first counts as an insertion.
WHOLE, SKIPS, SKIPS_REPEAT = 0, 1, 2


def node_numbers(letters: str, base: int) -> list[int]:
    """The number of the trie node of every prefix of ``letters``, from the empty one on."""
    numbers = [1]
    for letter in letters:
        numbers.append((numbers[-1] * base + ord(letter)) % PRIME)
    return numbers


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, prefixes, suffixes, kinds = [], [], [], []
        for place, word in zip(batch["place"].to_pylist(), batch["word"].to_pylist()):
            before, after = node_numbers(word, FORWARD), node_numbers(word[::-1], BACKWARD)[::-1]
            places += [place] * (2 * len(word) + 1)
            prefixes += before + before[:-1]
            suffixes += after + after[1:]
            kinds += [WHOLE] * len(before)
            kinds += [SKIPS_REPEAT if x == y else SKIPS for x, y in zip(word, " " + word)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(places, pa.int64()), pa.array(prefixes, pa.int64()), pa.array(suffixes, pa.int64()), pa.array(kinds, pa.int8())],
            names=["place", "prefix", "suffix", "kind"],
        )


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """For each place in ``vocabulary`` (place, word): how many words are one letter away, and the first of them."""
    cuts = vocabulary.mapInArrow(_cuts, "place long, prefix long, suffix long, kind byte")
    here = Window.partitionBy("prefix", "suffix")
    of = lambda condition: F.when(condition, F.col("place"))
    skips, inserted = F.col("kind") != WHOLE, F.col("kind") == SKIPS
    met = cuts.withColumns({
        "whole": F.max(of(~skips)).over(here), "skipping": F.count(of(skips)).over(here), "first": F.min(of(skips)).over(here),
        "longer": F.count(of(inserted)).over(here), "first_longer": F.min(of(inserted)).over(here),
    }).where("skipping + IF(whole IS NULL, 0, 1) > 1").withColumn("second", F.min(of(skips & (F.col("place") > F.col("first")))).over(here))
    other = F.when(F.col("place") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    shorter = F.when(inserted, F.col("whole"))
    return met.select(
        "place",
        F.when(skips, F.col("skipping") - 1 + F.when(shorter.isNull(), 0).otherwise(1)).otherwise(F.col("longer")).alias("n_near"),
        F.when(skips, F.least(other, shorter)).otherwise(F.col("first_longer")).alias("nearest"),
    ).where("n_near > 0").groupBy("place").agg(F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (place, form) to the last form of each word. Every round doubles the steps taken."""
    checkpoint_root(forms.sparkSession)
    roots = forms.select("place", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("place").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("place", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Link the ``words`` (word, n: how often it occurs) that are one letter apart.

    Two words are near if they differ by exactly one inserted, deleted or replaced code point. A word's form is
    the most frequent word near it (of equally frequent ones the first in code-point order), if that is at least
    ``form_ratio`` times as frequent as the word. Returns word, form, root (the last word that forms lead to; the
    word itself without a form), n, n_near and form_n.

    Rows that repeat a word are added up; null words and counts are left out. An empty table gives an empty
    result, and other columns are ignored.
    """
    spark = words.sparkSession
    counted = words.where("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n"))
    # A word's place in order of frequency names it, and the smaller of two places is the better form.
    placed = with_global_position(counted.withColumn("rarity", -F.col("n")), ["rarity", "word"], position_col="place")
    path = scratch_path(spark, "vocabulary")
    placed.select("place", "word", "n").write.parquet(path)
    vocabulary = spark.read.parquet(path)
    # A few megabytes of words become many cuts, so they are spread out first.
    spread = vocabulary.select("place", "word").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    best = vocabulary.select(F.col("place").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    path = scratch_path(spark, "near-words")
    near = _near_words(spread).join(vocabulary, "place").join(best, "nearest")
    near.select("place", "n_near", "nearest", (F.col("form_n") >= F.col("n") * form_ratio).alias("has_form"), "form", "form_n").write.parquet(path)
    near = spark.read.parquet(path)
    roots = _roots(near.where("has_form").select("place", F.col("nearest").alias("form")))
    last = roots.join(vocabulary.select(F.col("place").alias("root"), F.col("word").alias("last")), "root").select("place", "last")
    return vocabulary.join(near, "place", "left").join(last, "place", "left").select(
        "word", F.when(F.col("has_form"), F.col("form")).alias("form"), F.coalesce("last", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("has_form"), F.col("form_n")).alias("form_n"),
    )


def with_typo(doc_id: int | None, word: str) -> str:
    """``word``, without one of its letters where its hash in this document says so."""
    h = crc32(f"{doc_id}:{word}".encode())
    return word if h % TYPO_EVERY else word[: h % len(word)] + word[h % len(word) + 1 :]


def _count_words(min_length: int):
    runs = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                lowered = text.as_py().encode("utf-8", "replace").lower().decode()
                for word, n in Counter(runs.findall(lowered)).items():
                    counts[with_typo(doc_id, word)] += n
            words = [word for word in counts if len(word) >= min_length]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[x] for x in words], pa.int64())], names=["word", "n"])

    return read


def words_with_typos(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each word of ``docs`` (doc_id, text) occurs, after every 31st or so has lost a letter: word, n.

    Words are runs of Latin letters, with A-Z as a-z, of at least ``min_length`` letters. A null text has none.
    """
    found = docs.where("text IS NOT NULL").select("doc_id", "text").mapInArrow(_count_words(min_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, where planted typos show whether forms are found."""
    return spelling_variants(words_with_typos(read_table(spark, tables_dir, "documents")))
