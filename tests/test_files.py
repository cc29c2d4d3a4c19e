"""Readers and writers: malformed lines, repeated headers, quoting round trips, overwrite rules."""

from __future__ import annotations

import os

import pytest

from kestrel.plans.ingest import ingest_access_log
from kestrel.sources import files
from kestrel.sources.schemas import ACCESS_LOG, PURCHASES

SCHEMA = "a INT, b STRING, c INT"


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_lenient_read_by_position(spark, tmp_path):
    path = _write(tmp_path / "in.txt", '1,"a,7\nx,b,8\n3,c\n4,d,9,extra\n')
    rows = [tuple(r) for r in files.read_delimited(spark, str(path), SCHEMA).collect()]
    assert rows == [(1, '"a', 7), (None, "b", 8), (3, "c", None), (4, "d", 9)]


@pytest.mark.parametrize("line", ["x,b,8", "3,c", "4,d,9,extra"])
def test_strict_read_fails_on_malformed_line(spark, tmp_path, line):
    path = _write(tmp_path / "in.txt", f"1,a,7\n{line}\n")
    with pytest.raises(Exception):
        files.read_delimited(spark, str(path), SCHEMA, strict=True).collect()


@pytest.mark.parametrize("use", [lambda rows: rows.count(), lambda rows: rows.select("a").collect(),
                                 lambda rows: rows.select("b").collect()])
@pytest.mark.parametrize("line", ["2,b,seven", "2,b"])
def test_strict_read_fails_whatever_is_selected(spark, tmp_path, line, use):
    path = _write(tmp_path / "in.txt", f"1,a,7\n{line}\n")
    with pytest.raises(Exception):
        use(files.read_delimited(spark, str(path), SCHEMA, strict=True))


def test_repeated_headers_are_all_dropped(spark, tmp_path):
    text = 'a,b,c\n1,"x, y",2\na,b,c\n3,z,\na,b,c\n'
    path = _write(tmp_path / "joined.csv", text)
    rows = sorted(tuple(r) for r in files.read_csv_drop_headers(spark, str(path),
                                                                 files_schema(SCHEMA)).collect())
    assert rows == [(1, "x, y", 2), (3, "z", None)]


def files_schema(ddl):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(ddl)


def test_csv_round_trip_keeps_awkward_text_and_refuses_overwrite(spark, tmp_path):
    # Descriptions made up for the test, each holding a character that needs quoting.
    rows = [(1, 2, 10.5, 1, 'has,comma'), (2, 2, 11.0, 2, 'has "quote"'), (3, 3, 12.25, 3, "tab\there"),
            (4, 3, 13.0, 4, "line\nbreak"), (5, None, None, 5, None), (6, 4, 14.0, 6, " spaced ")]
    df = spark.createDataFrame(rows, PURCHASES)
    target = str(tmp_path / "out")
    files.write_csv(df, target)
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        files.write_csv(df, target)
    assert sorted(os.listdir(target)) == before
    for name in before:
        if name.startswith("part-") and os.path.getsize(os.path.join(target, name)):
            assert open(os.path.join(target, name)).readline().startswith("trans_id,cust_id")
    back = files.read_csv_with_schema(spark, target, PURCHASES, multi_line=True)
    assert sorted(map(tuple, back.collect())) == sorted(rows, key=lambda r: r[0])


def test_delimited_write_replaces_earlier_contents(spark, tmp_path):
    target = str(tmp_path / "out")
    spark.createDataFrame([("stale",)], "value STRING").write.text(target)
    files.write_delimited(spark.createDataFrame([(1, 5), (2, 3)], "id BIGINT, degree BIGINT"), target, sep="\t")
    assert sorted(r.value for r in spark.read.text(target).collect()) == ["1\t5", "2\t3"]


def test_ingest_splits_good_and_bad_lines(spark, tmp_path):
    # Lines made up for the test: two good ones, then one per kind of defect.
    text = "1,2,3,glance,9\n,4,5,,7\n1,2,3,glance\n2,x,3,glance,9\n3,4,5,glance,soon\n4,5,6,glance,7,8\n5,,6,a,7\n"
    path = _write(tmp_path / "log.txt", text)
    good, bad = files.ingest_delimited(spark, str(path), ACCESS_LOG, required=("by_who", "what_page", "access_time"))
    assert sorted(map(tuple, good.collect()), key=str) == sorted([(1, 2, 3, "glance", 9), (None, 4, 5, None, 7)], key=str)
    assert sorted(r.line for r in bad.collect()) == sorted(text.splitlines()[2:])


def test_ingest_splits_each_line_once(spark, tmp_path):
    path = _write(tmp_path / "log.txt", "1,2,3,glance,9\n")
    for frame in files.ingest_delimited(spark, str(path), ACCESS_LOG, required=("by_who",)):
        assert frame._jdf.queryExecution().executedPlan().toString().count("split(") == 1


def test_ingest_of_odd_and_repeated_lines(spark, tmp_path):
    # Lines made up for the test: two equal good ones, an empty one, a number beyond BIGINT twice, and signs and spaces.
    too_large = "1,2,3,a,9223372036854775808"
    path = _write(tmp_path / "log.txt", f"1,2,3,a,4\n1,2,3,a,4\n\n{too_large}\n{too_large}\n-1,+2,3, \"a,5\n 1,2,3,a,4\n,,,,\n")
    good, bad = files.ingest_delimited(spark, str(path), ACCESS_LOG, required=("by_who", "what_page", "access_time"))
    assert sorted(map(tuple, good.collect())) == [(-1, 2, 3, ' "a', 5), (1, 2, 3, "a", 4), (1, 2, 3, "a", 4)]
    assert sorted(map(tuple, bad.collect())) == [
        ("", "expected 5 fields"), (" 1,2,3,a,4", "access_id is not a whole number"), (",,,,", "by_who is missing"),
        (too_large, "access_time is not a whole number"), (too_large, "access_time is not a whole number")]


def test_social_job_from_text_matches_the_table_job(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F

    from kestrel.plans import social as social_jobs
    from kestrel.sources.tables import load_table

    paths = {}
    for name in ("profiles", "friendships", "access_log"):
        table = load_table(spark, sf_dir, name)
        line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in table.columns])
        paths[name] = str(tmp_path / f"{name}-text")
        table.select(line.alias("value")).write.text(paths[name])
    from_text = social_jobs.social_reports_from_text(spark, paths["profiles"], paths["friendships"],
                                                     paths["access_log"], str(tmp_path / "from-text"))
    from_tables = social_jobs.social_reports_job(spark, sf_dir, str(tmp_path / "from-tables"))
    assert sorted(map(tuple, from_text.collect())) == sorted(map(tuple, from_tables.collect()))
    assert len(from_text.collect()) == len(social_jobs.SOCIAL_REPORTS)


def test_access_log_ingest_holds_no_lines(spark, tmp_path, monkeypatch):
    def refuse(*_):
        raise AssertionError("the split lines must not be held")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    path = _write(tmp_path / "log.txt", "1,2,3,glance,4\n,2,3,,5\n2,x,3,glance,9\n")
    good = ingest_access_log(spark, str(path), str(tmp_path / "good"), str(tmp_path / "bad"))
    assert sorted(good.collect(), key=lambda r: r.access_time) == [(1, 2, 3, "glance", 4), (None, 2, 3, None, 5)]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [("2,x,3,glance,9", "by_who is not a whole number")]
