"""Command line: ``python -m kestrel <job> ...`` (or the same under spark-submit).

Jobs take their input and output paths and parameters as arguments. ``report`` runs any
table-folder report by name and writes it as headerless delimited text.
"""

from __future__ import annotations

import argparse

from kestrel.plans import clustering, ingest, proximity, regression, retail, social, synthetic
from kestrel.session import build_session
from kestrel.sources import files

# Reports that read a folder of Parquet tables, by name.
REPORTS = {
    "page_visit_counts": social.page_visit_counts,
    "top_visited_pages": social.top_visited_pages,
    "least_visited_pages": social.least_visited_pages,
    "nationality_counts": social.nationality_counts,
    "friendship_degrees": social.friendship_degrees,
    "friend_counts": social.friend_counts,
    "friend_counts_with_unknown_ids": social.friend_counts_with_unknown_ids,
    "above_average_friends": social.above_average_friends,
    "distinct_friendships": social.distinct_friendships,
    "visitor_activity": social.visitor_activity,
    "late_first_visit": social.late_first_visit,
    "visits_by_access_type": social.visits_by_access_type,
    "visits_by_nationality_pair": social.visits_by_nationality_pair,
    "unvisited_friends_directed": social.unvisited_friends_directed,
    "unvisited_friends_symmetric": social.unvisited_friends_symmetric,
    "friend_page_visit_share": social.friend_page_visit_share,
    "access_log_dedup": social.access_log_dedup,
    "late_visit_audit": social.late_visit_audit,
    "approx_distinct_pages_per_visitor": social.approx_distinct_pages_per_visitor,
    "heavy_hitter_pages": social.heavy_hitter_pages,
    "spend_by_basket_size": retail.spend_by_basket_size,
    "young_cohort_spend": retail.young_cohort_spend,
    "cohort_dominance_pairs": retail.cohort_dominance_pairs,
    "customer_spend_summary": retail.customer_spend_summary,
    "top_spending_customers": retail.top_spending_customers,
    "close_contact_pairs": proximity.close_contact_pairs,
    "people_at_risk": proximity.people_at_risk,
    "infected_contact_counts": proximity.infected_contact_counts,
    "every_nth_person": proximity.every_nth_person,
    "silhouette_scores": clustering.silhouette_scores,
    "silhouette_sampled_estimate": clustering.silhouette_sampled_estimate,
    "silhouette_by_cluster": clustering.silhouette_by_cluster,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("report", help="run a table-folder report and write it as delimited text")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("tables_dir")
    p.add_argument("output")
    p.add_argument("--sep", default=",")

    p = sub.add_parser("social-reports", help="all social reports from raw headerless text files")
    for a in ("profiles", "friendships", "access_log", "output"):
        p.add_argument(a)
    p.add_argument("--report", action="append", metavar="NAME[=VALUE]",
                   help="only this report, with a value for its parameter; can be repeated")

    p = sub.add_parser("contact-tracing", help="the three contact reports from CSV files with a header")
    for a in ("people_csv", "infected_csv", "output"):
        p.add_argument(a)
    p.add_argument("--radius", type=float, default=6)

    p = sub.add_parser("shop-report", help="the shop report from CSV files with a header")
    for a in ("customers_csv", "purchases_csv", "output"):
        p.add_argument(a)

    p = sub.add_parser("regression", help="fit and score the three purchase-total models")
    for a in ("customers_csv", "purchases_csv"):
        p.add_argument(a)

    p = sub.add_parser("ingest-log", help="typed access-log table plus quarantined lines")
    for a in ("text", "table", "quarantine"):
        p.add_argument(a)

    for name in ("kmeans-round", "kmeans-rounds", "kmeans-converge", "kmeans-label", "kmeans-lines"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        p.add_argument("k", type=int)
        if name == "kmeans-rounds":
            p.add_argument("rounds", type=int)
        if name in ("kmeans-converge", "kmeans-label", "kmeans-lines"):
            p.add_argument("max_rounds", type=int)
            p.add_argument("threshold", type=float)
        p.add_argument("--seed", type=int, default=0)

    p = sub.add_parser("generate", help="write synthetic tables")
    p.add_argument("family", choices=["social", "shop", "points", "people"])
    p.add_argument("output")
    p.add_argument("--n", type=int, default=None,
                   help="rows: profiles (social), customers (shop), points or people")
    p.add_argument("--friendships", type=int, default=20_000_000, help="friendship rows (social)")
    p.add_argument("--visits", type=int, default=10_000_000, help="access-log rows (social)")
    p.add_argument("--per-customer", type=int, default=100, help="purchases per customer (shop)")
    p.add_argument("--seed", type=int, default=0)
    p.add_argument("--infected-rate", type=float, default=None)

    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.job == "report":
        files.write_delimited(REPORTS[args.name](spark, args.tables_dir), args.output, sep=args.sep)
    elif args.job == "social-reports" and args.report:
        requests = {name: value if given else None for name, given, value in (r.partition("=") for r in args.report)}
        social.requested_reports_from_text(spark, requests, args.profiles, args.friendships, args.access_log, args.output).show()
    elif args.job == "contact-tracing":
        proximity.contact_tracing_job(spark, args.people_csv, args.infected_csv, args.output, args.radius).show()
    elif args.job == "social-reports":
        social.social_reports_from_text(spark, args.profiles, args.friendships, args.access_log, args.output).show()
    elif args.job == "shop-report":
        retail.retail_report_job(spark, args.customers_csv, args.purchases_csv, args.output).show()
    elif args.job == "regression":
        regression.purchase_total_regression_job(spark, args.customers_csv, args.purchases_csv)
    elif args.job == "ingest-log":
        ingest.ingest_access_log(spark, args.text, args.table, args.quarantine)
    elif args.job == "kmeans-round":
        clustering.kmeans_one_round_job(spark, args.input, args.output, args.k, args.seed).show()
    elif args.job == "kmeans-rounds":
        clustering.kmeans_fixed_rounds_job(spark, args.input, args.output, args.k, args.rounds, args.seed).show()
    elif args.job == "kmeans-converge":
        clustering.kmeans_until_converged_job(spark, args.input, args.output, args.k, args.max_rounds,
                                              args.threshold, args.seed).show()
    elif args.job == "kmeans-label":
        clustering.kmeans_label_job(spark, args.input, args.output, args.k, args.max_rounds, args.threshold, args.seed)
    elif args.job == "kmeans-lines":
        clustering.kmeans_plain_lines_job(spark, args.input, args.output, args.k, args.max_rounds, args.threshold, args.seed)
    elif args.job == "generate":
        if args.family == "social":
            synthetic.write_social_tables(spark, args.output, profiles=args.n or 200_000,
                                          friendships=args.friendships, visits=args.visits, seed=args.seed)
        elif args.family == "shop":
            synthetic.write_shop_tables(spark, args.output, customers=args.n or 50_000,
                                        per_customer=args.per_customer, seed=args.seed)
        elif args.family == "points":
            synthetic.write_points(spark, args.output, n=args.n or 5_000, seed=args.seed)
        else:
            synthetic.write_people(spark, args.output, n=args.n or 10_000, infected_rate=args.infected_rate,
                                   seed=args.seed)


if __name__ == "__main__":
    main()
