"""Shop and contact-tracing operators: DuckDB comparisons and small hand-built cases."""

from __future__ import annotations

import math

import pytest

from kestrel.operators import ordering, proximity, retail
from kestrel.sources.schemas import PEOPLE
from kestrel.sources.tables import load_table
from tests.conftest import assert_same_rows


def _tables(spark, base):
    return {n: load_table(spark, base, n) for n in ("purchases", "customers", "people", "infected")}


CASES = [
    ("capped", lambda t: retail.purchases_up_to(t["purchases"]), retail.PURCHASES_UP_TO_CAP_SQL, False),
    ("spend_by_size", lambda t: retail.spend_by_item_count(t["purchases"]), retail.SPEND_BY_BASKET_SIZE_SQL, False),
    ("young_cohort", lambda t: retail.cohort_spend(t["purchases"], t["customers"]), retail.YOUNG_COHORT_SPEND_SQL, False),
    ("dominance", lambda t: retail.dominance_pairs(retail.cohort_spend(t["purchases"], t["customers"])),
     retail.COHORT_DOMINANCE_PAIRS_SQL, False),
    ("features", lambda t: retail.purchase_features(t["purchases"], t["customers"]), retail.PURCHASE_FEATURES_SQL, False),
    ("summary", lambda t: retail.customer_spend_summary(t["purchases"], t["customers"]),
     retail.CUSTOMER_SPEND_SUMMARY_SQL, False),
    ("top_spenders", lambda t: retail.top_spending_customers(t["purchases"], t["customers"]),
     retail.TOP_SPENDING_CUSTOMERS_SQL, True),
    ("orphans", lambda t: retail.split_orphan_purchases(t["purchases"], t["customers"])[1],
     retail.PURCHASES_ORPHAN_QUARANTINE_SQL, False),
    ("status", lambda t: proximity.people_by_status(t["people"]), proximity.PEOPLE_BY_INFECTION_STATUS_SQL, False),
    ("contacts", lambda t: proximity.close_contacts(t["people"], t["infected"]), proximity.CLOSE_CONTACT_PAIRS_SQL, False),
    ("contacts_salted", lambda t: proximity.close_contacts(t["people"], t["infected"], part_rows=2),
     proximity.CLOSE_CONTACT_PAIRS_SQL, False),
    ("at_risk", lambda t: proximity.people_at_risk(t["people"], t["infected"]), proximity.PEOPLE_AT_RISK_SQL, False),
    ("contact_counts", lambda t: proximity.contact_counts(t["people"]), proximity.INFECTED_CONTACT_COUNTS_SQL, False),
    ("every_nth", lambda t: ordering.every_nth_row(t["people"], ["id", "x", "y", "name", "age", "infected"], 200)
     .select("position", "id", "x", "y", "name", "age", "infected"), proximity.EVERY_NTH_PERSON_SQL, False),
]


@pytest.mark.parametrize("name,build,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, build, sql, ordered):
    assert_same_rows(build(_tables(spark, sf_dir)), sql, sf_dir, ordered)


@pytest.mark.parametrize("name,build,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, build, sql, ordered):
    assert_same_rows(build(_tables(spark, odd_dir)), sql, odd_dir, ordered)


def test_retail_golden_case(spark):
    customers = spark.createDataFrame([(1, 18), (2, 25), (3, 26), (4, 25)], "id BIGINT, age BIGINT")
    purchases = spark.createDataFrame(
        [(1, 1, 600.0, 1), (2, 1, 600.25, 1), (3, 2, 100.0, 1), (4, 2, 200.0, 3), (5, 3, 50.0, 3), (6, 4, 600.0, 3)],
        "trans_id BIGINT, cust_id BIGINT, trans_total DOUBLE, item_num BIGINT")
    assert sorted(r.trans_id for r in retail.purchases_up_to(purchases).collect()) == [1, 3, 4, 5, 6]
    by_size = {r.item_num: (r.median_total, r.min_total, r.max_total)
               for r in retail.spend_by_item_count(purchases).collect()}
    assert by_size == {1: (350.0, 100.0, 600.0), 3: (200.0, 50.0, 600.0)}
    cohort = retail.cohort_spend(purchases, customers)
    assert sorted(tuple(r) for r in cohort.collect()) == [(1, 18, 600.0, 1), (2, 25, 300.0, 4), (4, 25, 600.0, 3)]
    pairs = retail.dominance_pairs(cohort).select("c1_id", "c2_id").collect()
    assert [tuple(r) for r in pairs] == [(1, 2)]


def test_median_even_and_odd_groups_and_repeats(spark):
    rows = [(1, 5.0), (1, 1.0), (1, 3.0), (2, 4.0), (2, 4.0), (2, 10.0), (2, 1.0), (3, 7.0)]
    df = spark.createDataFrame(rows, "g BIGINT, v DOUBLE").repartition(3)
    got = {r.g: r.median for r in retail.exact_median_by_group(df, "g", "v").collect()}
    assert got == {1: 3.0, 2: 4.0, 3: 7.0}


def test_contacts_golden_case(spark):
    rows = [("a", 10, 10, "yes"), ("b", 16, 10, "no"), ("c", 15, 14, "no"), ("d", 10, 10, "no"),
            ("e", 12, 10, "yes"), ("f", 100, 100, "yes"), ("g", 3, 10, "no")]
    people = spark.createDataFrame([(i, x, y, None, None, f) for i, x, y, f in rows], PEOPLE)
    infected = proximity.people_by_status(people, "yes").drop("infected")
    pairs = {(r.id, r.infected_id) for r in proximity.close_contacts(people, infected).collect()}
    assert pairs == {("a", "e"), ("b", "a"), ("b", "e"), ("c", "e"), ("d", "a"), ("d", "e"), ("e", "a")}
    risk = {r.id: r.infected_id for r in proximity.people_at_risk(people, infected).collect()}
    assert risk == {"a": "e", "b": "a", "c": "e", "d": "a", "e": "a"}
    counts = {r.infected_id: r.contact_count for r in proximity.contact_counts(people).collect()}
    assert counts == {"a": 2, "e": 3}


def test_grid_join_equals_brute_force_with_negative_and_fractional_coordinates(spark):
    import random
    rng = random.Random(7)
    pts = [(f"p{i}", rng.uniform(-30, 30), rng.uniform(-30, 30)) for i in range(300)]
    people = spark.createDataFrame([(i, x, y, None, None) for i, x, y in pts],
                                   "id STRING, x DOUBLE, y DOUBLE, name STRING, age BIGINT")
    infected = people.where("id < 'p2'")
    got = {(r.id, r.infected_id) for r in proximity.close_contacts(people, infected, radius=4.5).collect()}
    want = {(a, b) for a, ax, ay in pts for b, bx, by in pts if b < "p2" and a != b
            and (ax - bx) ** 2 + (ay - by) ** 2 <= 4.5 ** 2}
    assert got == want


def test_a_crowded_spot_is_compared_in_parts(spark):
    import random
    rng = random.Random(8)
    # A third of all people and half of the reports are on one spot; one person there is listed very often.
    place = lambda i: (5, 5) if i % 3 == 0 else (rng.randint(0, 60), rng.randint(0, 60))
    rows = [(f"p{i}", *place(i), None, None) for i in range(600)]
    schema = "id STRING, x BIGINT, y BIGINT, name STRING, age BIGINT"
    people = spark.createDataFrame(rows + [rows[0]] * 300, schema)
    infected = spark.createDataFrame(rows[::10] + [(f"q{i}", 5, 6, None, None) for i in range(60)], schema)
    joined = proximity.close_contacts(people, infected, part_rows=16)
    got = [(r.id, r.infected_id) for r in joined.collect()]
    want = {(a.id, b.id) for a in people.distinct().collect() for b in infected.collect()
            if a.id != b.id and (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 36}
    assert len(got) == len(want) and set(got) == want
    parts = proximity._in_parts(*(t.withColumnsRenamed({"x": "cx", "y": "cy"}) for t in (people.distinct(), infected.withColumnRenamed("id", "infected_id"))), 16)
    largest = parts[0].where("cx = 5 AND cy = 5").groupBy("part", "source_part").count().agg({"count": "max"}).first()[0]
    assert largest < 40


def test_medians_of_a_large_group_lie_in_a_narrow_bracket(spark):
    rows = spark.range(40_001).selectExpr("id % 2 AS g", "CAST(pmod(hash(id), 9973) AS DOUBLE) / 7 AS v")
    got = {r.g: r.median for r in retail.median_min_max_by_group(rows, "g", "v", accuracy=200).collect()}
    want = {r.g: r.median for r in rows.groupBy("g").agg({"v": "median"}).toDF("g", "median").collect()}
    assert got == pytest.approx(want)


def test_every_nth_is_stable_under_repartitioning(spark):
    df = spark.range(1, 1001).selectExpr("cast(id as string) as k").repartition(7)
    got = [(r.position, r.k) for r in ordering.every_nth_row(df, ["k"], 100).orderBy("position").collect()]
    want = [(i, k) for i, k in enumerate(sorted(str(v) for v in range(1, 1001)), start=1) if i % 100 == 0]
    assert got == want
    assert ordering.every_nth_row(df.limit(99), ["k"], 100).count() == 0
    assert not math.isnan(0.0)


def test_every_nth_counts_each_copy_of_a_hot_row(spark):
    import random
    rng = random.Random(3)
    rows = [(f"k{rng.randrange(60):03d}", rng.randrange(3)) for _ in range(700)]
    rows += [("k030", 1)] * 450 + [("k031", None)] * 7
    df = spark.createDataFrame(rows, "k STRING, v INT").repartition(5)
    got = sorted(tuple(r) for r in ordering.every_nth_row(df, ["k", "v"], 40).collect())
    ordered = sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1]))
    want = [(i, k, v) for i, (k, v) in enumerate(ordered, start=1) if i % 40 == 0]
    assert got == want


def test_median_with_a_hot_repeated_value(spark):
    import random
    import statistics
    rng = random.Random(5)
    rows = [(rng.randrange(4), float(rng.randrange(50))) for _ in range(400)]
    rows += [(2, 17.0)] * 600 + [(5, 1.0), (5, 2.0), (3, None)]
    df = spark.createDataFrame(rows, "g BIGINT, v DOUBLE").repartition(6)
    got = {r.g: r.median for r in retail.exact_median_by_group(df, "g", "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_spend_keeps_exact_bounds_and_a_middle_median(spark, folder, request):
    purchases = load_table(spark, request.getfixturevalue(folder), "purchases")
    groups = {}
    for r in purchases.where("trans_total <= 600 AND trans_total IS NOT NULL").select("item_num", "trans_total").collect():
        groups.setdefault(r.item_num, []).append(r.trans_total)
    got = {r.item_num: r for r in retail.approx_spend_by_item_count(purchases).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert (row.min_total, row.max_total) == (values[0], values[-1])
        assert values[(n - 1) // 2] <= row.median_total <= values[n // 2]
