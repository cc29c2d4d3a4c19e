"""Spelling variants against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from kestrel.llm.spelling import spelling_variants, with_typo, words_with_typos


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [x for x in counts if _one_apart(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: x for w, x in best.items() if counts[x] >= ratio * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def _rows(frame) -> list[tuple]:
    return [tuple(r) for r in frame.select("word", "form", "root", "n", "n_near", "form_n").collect()]


def test_all_pairs(spark):
    rng = random.Random(1)
    # Few letters and lengths, so that words have many neighbours, runs of equal letters and equal counts.
    words = {"".join(rng.choices("aaabé", k=rng.randint(1, 6))): rng.choice([1, 2, 2, 10, 20, 200]) for _ in range(400)}
    words["x" * 3000] = words["x" * 2999] = 1
    frame = spark.createDataFrame([(w, n, "clash", 0) for w, n in words.items()], "word string, n long, form string, place int")
    found = _rows(spelling_variants(frame.repartition(3)))
    assert len(found) == len(words) and set(found) == _expected(words, 10)


def test_forms_are_followed_to_the_last(spark):
    words = {f"{'b' * i}{'a' * (9 - i)}": 10**i for i in range(9)}
    found = {r[0]: r for r in _rows(spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")))}
    assert {r[2] for r in found.values()} == {"b" * 8 + "a"}
    assert found["a" * 9][1] == "b" + "a" * 8


def test_odd_rows(spark):
    schema = "word string, n long"
    rows = [(None, 5), ("alone", None), ("twice", 3), ("twice", 4), ("", 1), ("a", 100)]
    assert set(_rows(spelling_variants(spark.createDataFrame(rows, schema)))) == {
        ("twice", None, "twice", 7, 0, None), ("", "a", "a", 1, 1, 100), ("a", None, "a", 100, 1, None),
    }
    assert _rows(spelling_variants(spark.createDataFrame([], schema))) == []


def test_words_of_texts(spark):
    rng = random.Random(2)
    texts = [None, "", "1234 ?", "short Words, LONGWORDS; longwords Ünïcödes", *(" ".join(rng.choices(["Straßen", "Vehicles", "ÀPROPOSÉ", "seventy", "it"], k=99)) for _ in range(40))]
    want: Counter[str] = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            want[with_typo(i, "".join(c.lower() if c.isascii() else c for c in run))] += 1
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    assert {tuple(r) for r in words_with_typos(docs).collect()} == {(w, n) for w, n in want.items() if len(w) >= 7 and n >= 2}
    assert any(len(w) == 7 and w not in ("straßen", "seventy") for w in want)
