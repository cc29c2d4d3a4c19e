"""Social-network reports as runnable jobs over a folder of tables.

Each ``*(spark, tables_dir)`` function reads the Parquet tables it needs and returns the report.
``social_reports_job`` runs the whole report set over the tables and ``social_reports_from_text``
over raw delimited text; both write each report to its own folder.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import graph, social
from kestrel.session import scratch_path
from kestrel.sources import files
from kestrel.sources.schemas import ACCESS_LOG, FRIENDSHIPS, PROFILES
from kestrel.sources.tables import load_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def page_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.page_visit_counts(_t(spark, tables_dir, "access_log"))


def top_visited_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return social.top_visited_pages(_t(spark, tables_dir, "access_log"), _t(spark, tables_dir, "profiles"), n)


def least_visited_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return social.least_visited_pages(_t(spark, tables_dir, "access_log"), n)


def nationality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.count_by_nationality(_t(spark, tables_dir, "profiles"))


def nationality_members(spark: SparkSession, tables_dir: str, nationality: str = "Aravian") -> DataFrame:
    return social.profiles_by_nationality(_t(spark, tables_dir, "profiles"), nationality)


def nationality_members_full_rows(spark: SparkSession, tables_dir: str, nationality: str = "Aravian") -> DataFrame:
    return social.profiles_by_nationality(_t(spark, tables_dir, "profiles"), nationality, None)


def friendship_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.degrees(_t(spark, tables_dir, "friendships"))


def friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.friend_counts(_t(spark, tables_dir, "profiles"), _t(spark, tables_dir, "friendships"))


def friend_counts_with_unknown_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.friend_counts(_t(spark, tables_dir, "profiles"), _t(spark, tables_dir, "friendships"),
                                keep_unknown=True)


def above_average_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.above_average_degree(_t(spark, tables_dir, "friendships"), _t(spark, tables_dir, "profiles"))


def distinct_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.distinct_friendships(_t(spark, tables_dir, "friendships"))


def visitor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.user_activity(_t(spark, tables_dir, "access_log"))


def late_first_visit(spark: SparkSession, tables_dir: str, threshold: int = 100000) -> DataFrame:
    return social.first_access_after(_t(spark, tables_dir, "access_log"), _t(spark, tables_dir, "profiles"),
                                     threshold)


def visits_by_access_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.visits_by_access_type(_t(spark, tables_dir, "access_log"))


def visits_by_nationality_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.visits_by_nationality_pair(_t(spark, tables_dir, "access_log"), _t(spark, tables_dir, "profiles"))


def unvisited_friends_directed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.unvisited_friends_directed(_t(spark, tables_dir, "friendships"),
                                             _t(spark, tables_dir, "access_log"), _t(spark, tables_dir, "profiles"))


def unvisited_friends_symmetric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.unvisited_friends_symmetric(_t(spark, tables_dir, "friendships"),
                                              _t(spark, tables_dir, "access_log"), _t(spark, tables_dir, "profiles"))


def friend_page_visit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.friend_page_visit_share(_t(spark, tables_dir, "friendships"), _t(spark, tables_dir, "access_log"))


def access_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.access_log_dedup(_t(spark, tables_dir, "access_log"))


def late_visit_audit(spark: SparkSession, tables_dir: str, limit: int = 100000) -> DataFrame:
    return social.late_visits(_t(spark, tables_dir, "access_log"), limit)


def write_clean_access_log(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the de-duplicated log as a Parquet table and return it read back."""
    social.access_log_dedup(_t(spark, tables_dir, "access_log")).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def output_folder(base: str, report: str) -> str:
    return os.path.join(base, report)


# Reports of the social job: (name, separator of its output text).
SOCIAL_REPORTS = [
    ("nationality_members_report", ","),
    ("top_visited_pages_report", "\t"),
    ("nationality_counts_report", "\t"),
    ("friend_counts_report", ","),
    ("visitor_activity_report", ","),
    ("unvisited_friends_directed_report", ","),
    ("late_first_visit_report", ","),
    ("above_average_friends_report", ","),
]


def social_reports(profiles: DataFrame, friendships: DataFrame, access_log: DataFrame,
                   nationality: str = "Aravian", threshold: int = 100000) -> dict[str, DataFrame]:
    """Every social report over the three inputs, by report name."""
    return {
        "nationality_members_report": social.profiles_by_nationality(profiles, nationality),
        "top_visited_pages_report": social.top_visited_pages(access_log, profiles),
        "nationality_counts_report": social.count_by_nationality(profiles),
        "friend_counts_report": social.friend_counts(profiles, friendships),
        "visitor_activity_report": social.user_activity(access_log),
        "unvisited_friends_directed_report": social.unvisited_friends_directed(friendships, access_log, profiles),
        "late_first_visit_report": social.first_access_after(access_log, profiles, threshold),
        "above_average_friends_report": social.above_average_degree(friendships, profiles),
    }


def write_social_reports(spark: SparkSession, profiles: DataFrame, friendships: DataFrame, access_log: DataFrame,
                         out_dir: str, nationality: str = "Aravian", threshold: int = 100000,
                         parallel: int = 4) -> DataFrame:
    """Write each report to ``out_dir/<report>`` as headerless delimited text (earlier contents
    replaced) and return how many rows each folder holds. -> report, rows

    The reports are independent Spark jobs, so up to ``parallel`` of them are submitted at once
    and the cluster schedules their tasks side by side instead of one report after another.
    """
    reports = social_reports(profiles, friendships, access_log, nationality, threshold)

    def write(item: tuple[str, str]) -> tuple[str, int]:
        name, sep = item
        target = output_folder(out_dir, name)
        files.write_delimited(reports[name], target, sep=sep)
        return name, spark.read.text(target).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(write, SOCIAL_REPORTS))
    return spark.createDataFrame(counts, "report STRING, rows BIGINT")


def social_reports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The social job over the folder's tables, writing under ``out_dir`` (a fresh scratch
    folder under the session's checkpoint folder when not given)."""
    target = out_dir or scratch_path(spark, "social-reports")
    return write_social_reports(spark, _t(spark, tables_dir, "profiles"), _t(spark, tables_dir, "friendships"),
                                _t(spark, tables_dir, "access_log"), target)


def stage_as_parquet(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a parsed input once as Parquet under the checkpoint folder and read it back, so later
    jobs read only the columns they need instead of parsing the raw text again."""
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _staged_text(spark: SparkSession, profiles_path: str, friendships_path: str, access_log_path: str) -> dict[str, DataFrame]:
    """The three raw files, each parsed once and staged as Parquet; several reports then read it column-pruned."""
    return {name: stage_as_parquet(spark, files.read_delimited(spark, path, schema), f"{name}-staged")
            for name, path, schema in (("profiles", profiles_path, PROFILES), ("friendships", friendships_path, FRIENDSHIPS),
                                       ("access_log", access_log_path, ACCESS_LOG))}


def social_reports_from_text(spark: SparkSession, profiles_path: str, friendships_path: str, access_log_path: str,
                             out_dir: str) -> DataFrame:
    """The social job from raw headerless comma-separated files read with their fixed schemas."""
    tables = _staged_text(spark, profiles_path, friendships_path, access_log_path)
    return write_social_reports(spark, tables["profiles"], tables["friendships"], tables["access_log"], out_dir)


# Reports that can be asked for by name: function, the tables it takes, and its parameter with its type, if any.
REQUESTABLE = {
    "page_visit_counts": (social.page_visit_counts, ["access_log"], None),
    "top_visited_pages_report": (social.top_visited_pages, ["access_log", "profiles"], ("n", int)),
    "least_visited_pages_report": (social.least_visited_pages, ["access_log"], ("n", int)),
    "nationality_counts_report": (social.count_by_nationality, ["profiles"], None),
    "nationality_members_report": (social.profiles_by_nationality, ["profiles"], ("nationality", str)),
    "nationality_members_full_rows": (partial(social.profiles_by_nationality, columns=None), ["profiles"], ("nationality", str)),
    "friendship_degrees": (social.degrees, ["friendships"], None),
    "friend_counts_report": (social.friend_counts, ["profiles", "friendships"], None),
    "friend_counts_with_unknown_ids": (partial(social.friend_counts, keep_unknown=True), ["profiles", "friendships"], None),
    "above_average_friends_report": (social.above_average_degree, ["friendships", "profiles"], None),
    "visitor_activity_report": (social.user_activity, ["access_log"], None),
    "late_first_visit_report": (social.first_access_after, ["access_log", "profiles"], ("threshold", int)),
    "unvisited_friends_directed_report": (social.unvisited_friends_directed, ["friendships", "access_log", "profiles"], None),
    "unvisited_friends_symmetric_report": (social.unvisited_friends_symmetric, ["friendships", "access_log", "profiles"], None),
}

# Reports that rank pages by their visits; they can share one count of them.
PAGE_RANKINGS = {"top_visited_pages_report", "least_visited_pages_report"}


def requested_reports_from_text(spark: SparkSession, requests: dict[str, str | None], profiles_path: str, friendships_path: str,
                                access_log_path: str, out_dir: str) -> DataFrame:
    """Run the reports named in ``requests``, each with the value given for its parameter, from the three raw files.

    Without a value a report uses its default. Each is written as headerless comma-separated text to its own
    folder under ``out_dir``. If several of them rank pages, the log is read and counted once for all of these.
    -> report, parameter, rows
    """
    for name, value in requests.items():
        if name not in REQUESTABLE:
            raise ValueError(f"there is no report {name}; choose from {', '.join(sorted(REQUESTABLE))}")
        if value is not None and REQUESTABLE[name][2] is None:
            raise ValueError(f"{name} takes no parameter")
    tables = _staged_text(spark, profiles_path, friendships_path, access_log_path)
    shared = {}
    if PAGE_RANKINGS <= requests.keys():
        shared["counts"] = stage_as_parquet(spark, social.page_visit_counts(tables["access_log"]), "page-visits")
    sizes = []
    for name, value in requests.items():
        function, inputs, parameter = REQUESTABLE[name]
        given = {} if value is None else {parameter[0]: parameter[1](value)}
        if name in PAGE_RANKINGS:
            given |= shared
        report = function(*[tables[x] for x in inputs], **given)
        target = output_folder(out_dir, name)
        files.write_delimited(report, target)
        sizes.append((name, value, spark.read.text(target).count()))
    return spark.createDataFrame(sizes, "report STRING, parameter STRING, rows BIGINT")


SOCIAL_REPORTS_JOB_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql.strip()})"
    for name, sql in [
        ("nationality_members_report", social.NATIONALITY_MEMBERS_SQL),
        ("top_visited_pages_report", social.TOP_VISITED_PAGES_SQL),
        ("nationality_counts_report", social.NATIONALITY_COUNTS_SQL),
        ("friend_counts_report", social.FRIEND_COUNTS_SQL),
        ("visitor_activity_report", social.VISITOR_ACTIVITY_SQL),
        ("unvisited_friends_directed_report", social.UNVISITED_FRIENDS_DIRECTED_SQL),
        ("late_first_visit_report", social.LATE_FIRST_VISIT_SQL),
        ("above_average_friends_report", social.ABOVE_AVERAGE_FRIENDS_SQL),
    ])


def approx_distinct_pages_per_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.approx_user_activity(_t(spark, tables_dir, "access_log"))


def heavy_hitter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.heavy_hitter_pages(_t(spark, tables_dir, "access_log"))


def mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two friends, how many friends they have in common."""
    return graph.mutual_friend_counts(_t(spark, tables_dir, "friendships"))


def visited_page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of members' pages over the visits between them."""
    return graph.visited_page_rank(_t(spark, tables_dir, "access_log"))
