"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and works on all that the one
before it kept; all but the last return the columns of ``documents``. ``run`` writes each step's result as
Parquet in the session's checkpoint folder and reads it back, so a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.exact_dedup import exact_duplicates
from kestrel.llm.jaccard_join import near_duplicates
from kestrel.llm.language import UNKNOWN, identify_languages, learn_languages
from kestrel.llm.mixing import mixed_documents
from kestrel.llm.packing import pack_documents
from kestrel.llm.text import read_table, row_key
from kestrel.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents in no language: those without text or without a single letter.

    Where no document names its language, none can be learned, and the letters alone decide.
    """
    languages = learn_languages(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    keyed = docs.withColumns({"_row": row_key()})
    found = identify_languages(keyed.select(keyed["_row"].alias("doc_id"), "text"), languages)
    return _keep(docs, found.where(found.lang_pred != UNKNOWN).select(found.doc_id.alias("row")))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest doc_id.

    Rows that repeat a document have the same key, so they are dropped where the join has brought them together
    and the texts are not shuffled once more.
    """
    kept = exact_duplicates(docs).where("kept").select("row")
    return (docs.withColumn("row", row_key()).join(kept, "row", "left_semi")
            .dropDuplicates(["row", "doc_id", "text"]).drop("row"))


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest doc_id."""
    return _keep(docs, near_duplicates(docs).where("kept").select("row"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of the words."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the mix and place its pieces in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def _keep(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents named by ``rows`` (row)."""
    return docs.join(rows, row_key() == rows["row"], "left_semi")


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
