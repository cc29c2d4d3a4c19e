"""Large groups of near copies: links equal a comparison of all pairs, and replaced words add few compared pairs."""

from __future__ import annotations

import random

import pytest

from kestrel.llm import jaccard_join


def edited_copies(n: int, seed: int, sizes: tuple[int, ...] = (0, 1, 1, 1)) -> list[str]:
    """Made-up texts: copies of three originals, many just past the limit.

    An edit puts words in the place of others; the numbers of both are drawn from ``sizes``.
    """
    draw = random.Random(seed)
    originals = [[f"w{draw.randrange(5000)}" for _ in range(150)] for _ in range(3)]
    texts = []
    for i in range(n):
        words = list(originals[0 if i % 10 < 8 else 1 + i % 2])
        for _ in range(draw.randrange(12)):
            at = draw.randrange(len(words))
            words[at:at + draw.choice(sizes)] = [f"x{draw.randrange(10**6)}"] * draw.choice(sizes)
        texts.append(" ".join(words))
    return texts


def components(texts: list[str]) -> list[int]:
    """The smallest index reachable by links, from all pairs."""
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[k:k + 5]) for k in range(len(words) - 4)})
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(sets))]


@pytest.fixture
def compared(monkeypatch):
    """Counts the pairs given to the overlap count."""
    counts, plain = [], jaccard_join.similar_pairs

    def counted(pairs, *rest):
        counts.append(pairs.count())
        return plain(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "similar_pairs", counted)
    return counts


def test_links_inside_a_large_group_equal_all_pairs(spark):
    texts = edited_copies(700, 1)
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.component_id for r in sorted(found, key=lambda r: r.doc_id)] == components(texts)


def test_compared_pairs_stay_below_the_size_of_the_group(spark, compared):
    totals = []
    for n in (1000, 3000):
        compared.clear()
        jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(edited_copies(n, 2, (1,)))), "doc_id long, text string")).count()
        totals.append(sum(compared))
    assert totals[0] <= 1000 and totals[1] <= 3000, totals
