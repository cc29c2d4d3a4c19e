"""Contact-tracing reports as runnable jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import exposure, ordering, proximity
from kestrel.session import saved
from kestrel.sources import files
from kestrel.sources.schemas import INFECTED, PEOPLE
from kestrel.sources.tables import load_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def close_contact_pairs(spark: SparkSession, tables_dir: str, radius: float = 6) -> DataFrame:
    return proximity.close_contacts(_t(spark, tables_dir, "people"), _t(spark, tables_dir, "infected"), radius)


def people_at_risk(spark: SparkSession, tables_dir: str, radius: float = 6) -> DataFrame:
    return proximity.people_at_risk(_t(spark, tables_dir, "people"), _t(spark, tables_dir, "infected"), radius)


def infected_contact_counts(spark: SparkSession, tables_dir: str, radius: float = 6) -> DataFrame:
    return proximity.contact_counts(_t(spark, tables_dir, "people"), radius)


def people_by_infection_status(spark: SparkSession, tables_dir: str, status: str = "yes") -> DataFrame:
    return proximity.people_by_status(_t(spark, tables_dir, "people"), status)


def every_nth_person(spark: SparkSession, tables_dir: str, step: int = 200) -> DataFrame:
    people = _t(spark, tables_dir, "people")
    sampled = ordering.every_nth_row(people, ["id", "x", "y", "name", "age", "infected"], step)
    return sampled.select("position", "id", "x", "y", "name", "age", "infected")


def contact_tracing_job(spark: SparkSession, people_csv: str, infected_csv: str, out_dir: str, radius: float = 6) -> DataFrame:
    """The three contact reports from CSV files with a header line, as the tracing team receives them.

    Files may be joined end to end, so a header can stand anywhere. Each report is written as CSV with a header
    to its own folder under ``out_dir``. -> report, rows, infected_people
    """
    people = saved(files.read_csv_drop_headers(spark, people_csv, PEOPLE), "people-staged")
    infected = saved(files.read_csv_drop_headers(spark, infected_csv, INFECTED), "infected-staged")
    reports = {
        "close_contact_pairs": proximity.close_contacts(people, infected, radius),
        "people_at_risk": proximity.people_at_risk(people, infected, radius),
        "infected_contact_counts": proximity.contact_counts(people, radius),
    }
    sizes = []
    for name, report in reports.items():
        path = os.path.join(out_dir, name)
        files.write_csv(report, path)
        written = files.read_csv_with_schema(spark, path, report.schema)
        sizes.append((name, *written.agg(F.count(F.lit(1)), F.count_distinct("infected_id")).first()))
    return spark.createDataFrame(sizes, "report STRING, rows BIGINT, infected_people BIGINT")


def exposure_chain_steps(spark: SparkSession, tables_dir: str, radius: float = 6) -> DataFrame:
    """How many contacts separate each person from the nearest reported infected person."""
    return exposure.exposure_steps(_t(spark, tables_dir, "people"), _t(spark, tables_dir, "infected"), radius)
