"""Raw text ingest jobs: typed rows to a table, malformed lines to a quarantine folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources import files
from kestrel.sources.schemas import ACCESS_LOG


def ingest_access_log(spark: SparkSession, text_path: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Load 'access_id,by_who,what_page,access_type,access_time' lines into a typed Parquet table.

    A line is kept when it has exactly five fields, by_who, what_page and access_time are whole
    numbers and access_id is empty or a whole number; other lines go to the quarantine folder
    with their raw text and a reason. Each of the two writes reads the text: lines with their split
    fields take many times the room of the text, so they are never held. Returns the typed rows
    read back from the table.
    """
    good, bad = files.ingest_delimited(spark, text_path, ACCESS_LOG, required=("by_who", "what_page", "access_time"))
    good.write.mode("errorifexists").parquet(table_path)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.schema(ACCESS_LOG).parquet(table_path)
