"""Streaming reports on small streams built here: results equal the batch reports, restarts
neither lose nor repeat batches, and late rows still update their keys."""

from __future__ import annotations

import os

from kestrel.operators import social
from kestrel.sources.schemas import ACCESS_LOG, FRIENDSHIPS, PROFILES
from kestrel.streaming import core, reports

# Visits made up for the test: (access_id, by_who, what_page, access_type, access_time). Row 4
# is a re-delivery of row 2, row 6 arrives 500,000 clock units late, row 7 has no id.
VISITS = [
    (1, 10, 7, "glance", 900_000), (2, 11, 7, "read", 910_000), (3, 10, 8, None, 920_000),
    (2, 11, 7, "read", 910_000), (5, 12, 9, "glance", 930_000), (6, 10, 7, "glance", 420_000),
    (None, 13, 7, "like", 940_000), (8, 11, 8, "read", 950_000),
]


def _land(spark, source, rows):
    spark.createDataFrame(rows, ACCESS_LOG).coalesce(1).write.mode("append").parquet(source)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_counts_survive_a_restart_and_match_batch(spark, tmp_path):
    source, result, checkpoint = (str(tmp_path / p) for p in ("src", "res", "chk"))
    _land(spark, source, VISITS[:4])
    core.run_update(reports.page_visit_counts(core.file_stream(spark, source, ACCESS_LOG)), result, checkpoint)
    _land(spark, source, VISITS[4:])
    core.run_update(reports.page_visit_counts(core.file_stream(spark, source, ACCESS_LOG)), result, checkpoint)
    batch = social.page_visit_counts(spark.createDataFrame(VISITS, ACCESS_LOG))
    assert _rows(reports.read_page_visit_counts(spark, result)) == _rows(batch)
    assert len(os.listdir(result)) >= 2


def test_snapshots_keep_reads_short_and_right(spark, tmp_path):
    source, result, checkpoint = (str(tmp_path / p) for p in ("src", "res", "chk"))
    stream = lambda: reports.page_visit_counts(core.file_stream(spark, source, ACCESS_LOG))
    for i in range(9):
        _land(spark, source, [(i, 1, i % 3, "read", 5), (i, 1, i, "read", 5)])
        if i % 4 == 0:
            core.run_update(stream(), result, checkpoint, ["page_id"], snapshot_every=3)
            rows = [(j, 1, page, "read", 5) for j in range(i + 1) for page in (j % 3, j)]
            batch = social.page_visit_counts(spark.createDataFrame(rows, ACCESS_LOG))
            latest = reports.read_page_visit_counts(spark, result)
            assert _rows(latest) == _rows(batch)
    # Batch 8 is in the last snapshot, so that is all a read opens.
    assert {os.path.dirname(f).split("/res/")[1] for f in latest.inputFiles()} == {"_snapshots/batch=8"}
    # The last batch is written again, as after a failure before its commit.
    again = spark.read.parquet(os.path.join(result, "batch=8")).persist()
    again.count()
    core.changelog_writer(result, ["page_id"], 3)(again, 8)
    assert _rows(reports.read_page_visit_counts(spark, result)) == _rows(batch)


def test_friend_counts_follow_the_stream(spark, tmp_path):
    source, result, checkpoint = (str(tmp_path / p) for p in ("src", "res", "chk"))
    profiles = spark.createDataFrame([(i, f"M{i}", None, None, None) for i in range(5)], PROFILES)
    # Made-up friendships: one is delivered twice, one has no second person, one is with oneself.
    rows = [(1, 0, 1, 5, None), (1, 0, 1, 5, None), (2, 1, 0, 5, None), (3, 2, None, 5, None), (4, 3, 3, 5, None), (5, 2, 99, 5, None)]
    for half in (rows[:3], rows[3:]):
        spark.createDataFrame(half, FRIENDSHIPS).coalesce(1).write.mode("append").parquet(source)
        core.run_update(reports.friend_counts(core.file_stream(spark, source, FRIENDSHIPS)), result, checkpoint, ["id"])
    found = reports.read_friend_counts(spark, result, profiles)
    assert _rows(found) == _rows(social.friend_counts(profiles, spark.createDataFrame(rows, FRIENDSHIPS)))


def test_late_row_lowers_first_visit(spark, tmp_path):
    source, result, checkpoint = (str(tmp_path / p) for p in ("src", "res", "chk"))
    _land(spark, source, VISITS[:5])
    _land(spark, source, VISITS[5:])
    core.run_update(reports.first_visit_times(core.file_stream(spark, source, ACCESS_LOG)), result, checkpoint)
    got = {r.id: (r.first_access_time, r.last_access_time, r.visits) for r in
           reports.read_first_visit_times(spark, result).collect()}
    assert got[10] == (420_000, 920_000, 3)
    assert got[11] == (910_000, 950_000, 3)


def test_visitor_activity_and_windows_match_batch(spark, tmp_path):
    source = str(tmp_path / "src")
    for i in range(0, len(VISITS), 3):
        _land(spark, source, VISITS[i:i + 3])
    res_a, chk_a, res_w, chk_w = (str(tmp_path / p) for p in ("ra", "ca", "rw", "cw"))
    core.run_update(reports.visitor_page_counts(core.file_stream(spark, source, ACCESS_LOG)), res_a, chk_a)
    core.run_update(reports.windowed_page_visits(core.file_stream(spark, source, ACCESS_LOG)), res_w, chk_w)
    batch = spark.createDataFrame(VISITS, ACCESS_LOG)
    assert _rows(reports.read_visitor_activity(spark, res_a)) == _rows(social.user_activity(batch))
    windows = {(r.what_page, r.window_start): r.visit_count for r in reports.read_windowed_page_visits(spark, res_w).collect()}
    assert windows[(7, 890_001)] == 1 and windows[(7, 900_001)] == 2 and windows[(7, 410_001)] == 1
    assert sum(windows.values()) == len(VISITS)


def test_dedup_passes_each_id_once_and_keeps_null_ids(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / p) for p in ("src", "tbl", "chk"))
    _land(spark, source, VISITS[:3])
    _land(spark, source, VISITS[3:])
    core.run_append(reports.dedup_visits(core.file_stream(spark, source, ACCESS_LOG)), table, checkpoint)
    got = _rows(spark.read.schema(ACCESS_LOG).parquet(table))
    want = _rows(spark.createDataFrame(VISITS, ACCESS_LOG).distinct())
    assert got == want


def test_dedup_keeps_ids_that_arrive_far_out_of_order(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / p) for p in ("src", "tbl", "chk"))
    for access_id in (5_000_000, 5_000_001, 7, 8, 7, 2**61):
        _land(spark, source, [(access_id, 1, 2, "view", 3)])
        core.run_append(reports.dedup_visits(core.file_stream(spark, source, ACCESS_LOG)), table, checkpoint)
    got = sorted(r.access_id for r in spark.read.schema(ACCESS_LOG).parquet(table).collect())
    assert got == [7, 8, 5_000_000, 5_000_001, 2**61]


def test_dedup_drops_an_id_however_late_it_is_delivered_again(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / p) for p in ("src", "tbl", "chk"))
    for day, access_id in enumerate([7, 8, 9, 10, 7, 8]):
        _land(spark, source, [(access_id, 1, 2, "view", 10**12 * day)])
        core.run_append(reports.dedup_visits(core.file_stream(spark, source, ACCESS_LOG)), table, checkpoint)
    got = sorted((r.access_id, r.access_time) for r in spark.read.schema(ACCESS_LOG).parquet(table).collect())
    assert got == [(7, 0), (8, 10**12), (9, 2 * 10**12), (10, 3 * 10**12)]
    plan = reports.dedup_visits(core.file_stream(spark, source, ACCESS_LOG))._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan and "Watermark" not in plan


def test_ingest_restart_keeps_the_bag(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / p) for p in ("src", "tbl", "chk"))
    _land(spark, source, VISITS[:4])
    core.run_append(core.file_stream(spark, source, ACCESS_LOG), table, checkpoint)
    core.run_append(core.file_stream(spark, source, ACCESS_LOG), table, checkpoint)
    _land(spark, source, VISITS[4:])
    core.run_append(core.file_stream(spark, source, ACCESS_LOG), table, checkpoint)
    assert _rows(spark.read.schema(ACCESS_LOG).parquet(table)) == _rows(spark.createDataFrame(VISITS, ACCESS_LOG))


def test_exposure_alerts_match_batch_with_copied_people_and_reports(spark, tmp_path):
    from kestrel.operators import proximity
    from kestrel.sources.schemas import INFECTED, PEOPLE

    # Made-up people: "b" is copied three times, "e" is far from everyone.
    people_rows = [("a", 10, 10, "A", 30, "yes"), ("b", 14, 10, "B", 40, "no"), ("b", 14, 10, "B", 40, "no"),
                   ("b", 14, 10, "B", 40, "no"), ("c", 10, 15, "C", 50, "no"), ("d", 20, 20, "D", 60, "yes"),
                   ("e", 90, 90, "E", 70, "no")]
    people = spark.createDataFrame(people_rows, PEOPLE)
    reports_rows = [("a", 10, 10, "A", 30), ("d", 20, 20, "D", 60), ("a", 10, 10, "A", 30)]
    source, result, checkpoint = (str(tmp_path / p) for p in ("src", "res", "chk"))
    staged = reports.staged_people(spark, people)
    for row in reports_rows:
        spark.createDataFrame([row], INFECTED).coalesce(1).write.mode("append").parquet(source)
    core.run_update(reports.exposure_alerts(core.file_stream(spark, source, INFECTED), staged), result, checkpoint)
    batch = proximity.people_at_risk(people, spark.createDataFrame(reports_rows, INFECTED))
    assert _rows(reports.read_exposure_alerts(spark, result).select(*batch.columns)) == _rows(batch)
    assert staged.count() == 5
