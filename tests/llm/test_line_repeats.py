"""Removal of repeated lines against plain Python, on made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from kestrel.llm.line_repeats import LineRuns, drop_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, line string, gone int"


def _key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def _expected(texts: dict, min_documents: int, min_length: int) -> dict:
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(_key(line)) >= min_length:
                holders[_key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[_key(x)]) < min_documents or max(holders[_key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(4)
    lines = [" ".join(rng.choices(["Été", "and", "THE", "night", "long"], k=rng.randint(1, 8))) for _ in range(60)]
    lines += ["", " \t", "é" * 12, "a license line that nearly every document repeats"]
    weights = [1] * (len(lines) - 1) + [40]
    dressed = lambda line: rng.choice(["", " ", "\t"]) + rng.choice([line, line.upper() if line.isascii() else line]) + rng.choice(["", "\r"])
    made = {i * 7: "\n".join(dressed(x) for x in rng.choices(lines, weights, k=rng.randint(1, 12))) for i in range(80)}
    return made | {1: None, 2: "", 3: "\n\n", 4: "\n".join(lines * 300)}


@pytest.mark.parametrize("batches", [1, 7])
def test_repeated_lines(spark, texts, batches):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], SCHEMA).repartition(3)
    found = drop_repeated_lines(docs, min_documents=5, min_length=12, batches=batches).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in found} == _expected(texts, 5, 12)


def test_repeated_and_missing_ids(spark):
    line = "the same long line in all of these documents"
    docs = spark.createDataFrame([(None, line), (None, line), (1, line), (1, line), (2, line)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_dropped) for r in drop_repeated_lines(docs, min_documents=3).collect())
    assert found == [(0, 1), (0, 1), (1, 1), (1, 1), (2, 0)]
    assert all(r.n_dropped == 0 for r in drop_repeated_lines(docs, min_documents=4).collect())
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_runs_are_merged_into_levels(spark):
    index = LineRuns(spark, fan_out=2)
    for batch in range(6):
        rows = [(batch * 10 + i, f"{line}".encode()) for i in range(3) for line in (batch, batch // 2, "all")]
        index.add(spark.createDataFrame(rows, "document long, line binary").distinct())
        assert max(map(len, index.levels)) < 2
    counts = {r.line.decode(): (r.documents, r.keeper) for r in index.counts().collect()}
    index.forget()
    assert counts["all"] == (18, 2)
    assert counts["0"] == (6, 2) and counts["1"] == (9, 12) and counts["5"] == (3, 52)
