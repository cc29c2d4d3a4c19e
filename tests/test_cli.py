"""The command line writes the same rows as the library calls it wraps."""

from __future__ import annotations

import glob
import os

import pytest

from kestrel.__main__ import main
from kestrel.operators import social as social_ops
from kestrel.plans import social

OPTIONS = ["--master", "local[4]", "--shuffle-partitions", "4"]


def _lines(folder: str) -> list[str]:
    out = []
    for path in glob.glob(os.path.join(folder, "part-*")):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_report_command_writes_the_report(spark, sf_dir, tmp_path):
    target = str(tmp_path / "top")
    main(OPTIONS + ["report", "top_visited_pages", sf_dir, target, "--sep", "\t"])
    want = sorted("\t".join(str(v) for v in r) for r in social.top_visited_pages(spark, sf_dir).collect())
    assert sorted(_lines(target)) == want


def test_generated_social_text_feeds_the_social_command(spark, tmp_path):
    tables, reports = str(tmp_path / "social"), str(tmp_path / "reports")
    main(OPTIONS + ["generate", "social", tables, "--n", "300", "--friendships", "2000", "--visits", "3000"])
    main(OPTIONS + ["social-reports", f"{tables}/profiles", f"{tables}/friendships", f"{tables}/access_log", reports])
    assert len(_lines(f"{reports}/nationality_counts_report")) > 0
    activity = _lines(f"{reports}/visitor_activity_report")
    assert sum(int(line.split(",")[1]) for line in activity) == 3000


def test_requested_reports_take_their_parameters(spark, tmp_path):
    tables, reports = str(tmp_path / "social"), str(tmp_path / "reports")
    main(OPTIONS + ["generate", "social", tables, "--n", "300", "--friendships", "2000", "--visits", "3000"])
    inputs = [f"{tables}/{name}" for name in ("profiles", "friendships", "access_log")]
    requests = ["--report", "top_visited_pages_report=3", "--report", "unvisited_friends_symmetric_report"]
    main(OPTIONS + ["social-reports", *inputs, reports, *requests])
    assert sorted(os.listdir(reports)) == ["top_visited_pages_report", "unvisited_friends_symmetric_report"]
    assert len(_lines(f"{reports}/top_visited_pages_report")) == 3
    profiles, friendships, visits = (social._staged_text(spark, *inputs)[name] for name in ("profiles", "friendships", "access_log"))
    want = social_ops.unvisited_friends_symmetric(friendships, visits, profiles).collect()
    assert sorted(_lines(f"{reports}/unvisited_friends_symmetric_report")) == sorted(f"{r.id},{r.name}" for r in want)
    with pytest.raises(ValueError, match="takes no parameter"):
        social.requested_reports_from_text(spark, {"friendship_degrees": "3"}, *inputs, reports)
    with pytest.raises(ValueError, match="no report"):
        social.requested_reports_from_text(spark, {"other": None}, *inputs, reports)


def test_requested_page_rankings_count_the_log_once(spark, tmp_path, monkeypatch):
    # Made-up visits: a page without an owner, a repeated line, and lines without a page or a visitor.
    texts = {"profiles": "1,A,X,5,a\n2,B,X,5,b\n3,,,,\n", "friendships": "1,1,2,5,c\n",
             "access_log": "1,1,2,a,5\n1,1,2,a,5\n2,1,3,a,6\n3,2,9,a,7\n4,2,,a,7\n5,,1,a,8\n6,2,1,a,8\n7,3,1,a,8\n"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    inputs = [str(tmp_path / name) for name in texts]
    counted, count = [], social_ops.page_visit_counts
    monkeypatch.setattr(social_ops, "page_visit_counts", lambda log: counted.append(1) or count(log))
    requests = {"top_visited_pages_report": "2", "least_visited_pages_report": "3"}
    sizes = social.requested_reports_from_text(spark, requests, *inputs, str(tmp_path / "both"))
    assert len(counted) == 1
    assert sorted(map(tuple, sizes.collect())) == [("least_visited_pages_report", "3", 3), ("top_visited_pages_report", "2", 2)]
    assert _lines(str(tmp_path / "both" / "top_visited_pages_report")) == ["1,A,X,3", "2,B,X,2"]
    assert _lines(str(tmp_path / "both" / "least_visited_pages_report")) == [",1", "3,1", "9,1"]


def test_contact_tracing_from_csv(spark, tmp_path):
    header = "id,x,y,name,age,infected"
    # Made-up people; the second header is where two files were joined.
    people = [header, 'a,10,10,"A, B",30,yes', "b,14,10,B,40,no", header, "c,10,15,C,50,no", "b,14,10,B,40,no", "e,90,90,E,70, no"]
    infected = ["id,x,y,name,age", 'a,10,10,"A, B",30', "z,15,10,Z,20"]
    for name, lines in (("people", people), ("infected", infected)):
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    out = str(tmp_path / "out")
    main(OPTIONS + ["contact-tracing", *(str(tmp_path / f"{name}.csv") for name in ("people", "infected")), out])
    read = lambda name: sorted(line for line in _lines(f"{out}/{name}") if not line.startswith(("id,", "infected_id,")))
    assert read("close_contact_pairs") == ['a,10,10,"A, B",30,z', "b,14,10,B,40,a", "b,14,10,B,40,z", "c,10,15,C,50,a"]
    assert read("people_at_risk") == ['a,10,10,"A, B",30,z', "b,14,10,B,40,a", "c,10,15,C,50,a"]
    assert read("infected_contact_counts") == ["a,2"]
