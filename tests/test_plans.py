"""Plan checks: no row-at-a-time Python, no nested-loop or cartesian joins, filters reach scans,
and no table rows funnelled into one task."""

from __future__ import annotations

import pytest

from kestrel.plans import proximity, retail, social


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    social.page_visit_counts, social.top_visited_pages, social.least_visited_pages, social.nationality_counts,
    social.friend_counts, social.friend_counts_with_unknown_ids, social.above_average_friends,
    social.distinct_friendships, social.visitor_activity, social.late_first_visit, social.visits_by_access_type,
    social.visits_by_nationality_pair, social.unvisited_friends_directed, social.unvisited_friends_symmetric,
    social.friend_page_visit_share, social.access_log_dedup, social.late_visit_audit, social.heavy_hitter_pages,
    retail.spend_by_basket_size, retail.young_cohort_spend, retail.cohort_dominance_pairs, retail.purchase_features,
    retail.customer_spend_summary, retail.top_spending_customers, retail.purchases_orphan_quarantine,
    proximity.close_contact_pairs, proximity.people_at_risk, proximity.infected_contact_counts,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_python_rows_and_no_nested_loops(spark, sf_dir, query):
    plan = _plan(query(spark, sf_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_nationality_filter_and_columns_reach_the_scan(spark, sf_dir):
    plan = _plan(social.nationality_members(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(nationality), EqualTo(nationality,Aravian)]" in plan
    assert "ReadSchema: struct<name:string,nationality:string,hobby:string>" in plan


@pytest.mark.parametrize("query", QUERIES + [proximity.every_nth_person],
                         ids=[q.__name__ for q in QUERIES] + ["every_nth_person"])
def test_only_aggregated_rows_reach_a_single_task(spark, sf_dir, query):
    """Global totals and prefix sums run on one task, but only over rows already aggregated
    (per block, per partition, or a partial total per task), never over table rows."""
    lines = _plan(query(spark, sf_dir)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate" in lines[i + 1], lines[i + 1]
