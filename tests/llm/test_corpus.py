"""The corpus operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from kestrel.llm import (
    byte_repeats, exact_dedup, fingerprints, jaccard_join, language, mixing, packing, secrets, url_filter, word_repeats,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, digest string, row int, bucket string"


def _texts() -> list[str | None]:
    """Made-up texts: unrelated ones, copies, edited copies, shared passages, and odd ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = prose(60), prose(120)
    edited = base.split()
    edited[30:32] = ["changed", "here"]
    return [
        None, "", "   \n\t ", "one", "two words", base, base, base.upper(), " ".join(edited),
        f"{prose(50)} {passage} {prose(20)}", f"{passage}\n{prose(70)}", f"{passage} {passage}", prose(5000),
        "é" * 450 + " ñandú", "é" * 450, *(prose(40) for _ in range(6)),
    ]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, [None, "a", "b", "c"][i % 4], "clash", 1, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _by_id(frame) -> dict:
    rows = frame.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_duplicates(docs, texts):
    for i, r in _by_id(exact_dedup.exact_duplicates(docs, salts=2)).items():
        same = [j for j, t in texts.items() if (t or "") == (texts[i] or "")]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), i == max(same))
        assert r.text_sha256 == sha256((texts[i] or "").encode()).hexdigest()


def _without_repeats(units: dict, width: int) -> dict:
    count = Counter(tuple(u[i:i + width]) for u in units.values() for i in range(len(u) - width + 1))
    gone = {}
    for i, u in units.items():
        gone[i] = [False] * len(u)
        for at in range(len(u) - width + 1):
            if count[tuple(u[at:at + width])] > 1:
                gone[i][at:at + width] = [True] * width
    return gone


@pytest.mark.parametrize("crowded", [20_000, 0])
def test_repeated_passages(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr("kestrel.llm.segments.CROWDED", crowded)
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    gone = _without_repeats(words, 35)
    for i, r in _by_id(word_repeats.remove_repeated_passages(docs)).items():
        kept = " ".join(w for w, g in zip(words[i], gone[i]) if not g)
        assert (r.n_words, r.n_removed, r.kept_text) == (len(words[i]), sum(gone[i]), kept)


@pytest.mark.parametrize("crowded", [20_000, 0])
def test_repeated_strings(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr("kestrel.llm.segments.CROWDED", crowded)
    data = {i: (t or "").encode() for i, t in texts.items()}
    gone = _without_repeats(data, 100)
    for i, r in _by_id(byte_repeats.remove_repeated_strings(docs, width=100)).items():
        runs = len(re.findall("1+", "".join("01"[g] for g in gone[i])))
        assert (r.n_removed, r.n_spans, r.kept) == (sum(gone[i]), runs, bytes(b for b, g in zip(data[i], gone[i]) if not g))


def test_no_bucket_outgrows_its_limit(spark, monkeypatch):
    """A passage that stands in many different texts is found without its copies meeting in one bucket."""
    monkeypatch.setattr("kestrel.llm.segments.CROWDED", 3)
    rng = random.Random(4)
    prose = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage = prose(50)
    docs = spark.createDataFrame([(i, " ".join(prose(40) + passage + prose(40))) for i in range(12)], "doc_id long, text string")

    def count_small_buckets(batches):
        sizes = Counter()

        def watched():
            for batch in batches:
                sizes.update(batch["bucket"].to_pylist())
                assert max(sizes.values(), default=0) <= 3
                yield batch

        return word_repeats.count_windows(watched(), 35)

    monkeypatch.setattr(word_repeats, "count_windows", lambda batches, width: count_small_buckets(batches))
    assert {(r.n_words, r.n_removed) for r in word_repeats.remove_repeated_passages(docs).collect()} == {(130, 50)}


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = WORD.findall((t or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    for i, r in _by_id(jaccard_join.near_duplicates(docs)).items():
        assert (r.n_shingles, r.component_id) == (len(sets[i]), component[i])


def test_packing_round_trip(docs, texts):
    from os import environ, path

    from tokenizers import Tokenizer

    file = path.join(environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(file)
    ids: dict = {}
    for r in packing.token_pieces(docs, file, 64).orderBy("doc_id", "piece").collect():
        assert r.start == len(ids.setdefault(r.doc_id, b"")) // 4
        ids[r.doc_id] += r.ids
    for i, t in texts.items():
        want = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        assert [int.from_bytes(ids[i][k:k + 4], "little") for k in range(0, len(ids[i]), 4)] == want
    sequences: dict = {}
    for r in packing.pack_documents(docs, file, 64).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *(o + n for o, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64


def test_packed_sequences_hold_the_tokens_of_documents_that_share_an_id(spark):
    from os import environ, path

    file = path.join(environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = ["one two three four", "one two three four", "one two", "five " * 40]
    frame = spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string")
    sequences: dict = {}
    for r in packing.pack_documents(frame, file, 16).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, bytes(r.ids)))
    packed = b"".join(ids for pieces in sequences.values() for _, ids in sorted(pieces))
    tokenizer = packing.TextEncoder(file)
    want = b"".join(tokenizer.ids(t) + bytes(4) for t in texts)
    tokens = lambda ids: Counter(ids[k:k + 4] for k in range(0, len(ids), 4))
    assert tokens(packed) == tokens(want)
    assert all(sum(len(ids) for _, ids in pieces) <= 4 * 16 for pieces in sequences.values())


@pytest.mark.parametrize("text", ["a  b", "a   b", " a", "a ", "a \n b", "a\n\n b  ", "\x1c \x1c a", "it's 's  'll x",
                                  "I'LL ½٣ é́ 👩‍🚀<|endoftext|>\x00\x85", " " * 400_000 + "x", "ab" * 200_000])
def test_fast_tokens_equal_the_tokenizer_s(text):
    from os import environ, path

    tokens = packing.TextEncoder(path.join(environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    want = tokens.tokenizer.encode(text, add_special_tokens=False).ids
    assert tokens.fast and tokens.ids(text) == b"".join(i.to_bytes(4, "little") for i in want)


def test_packing_is_near_the_bound():
    rng = random.Random(1)
    counts = Counter(min(64, 1 + int(rng.expovariate(1 / 20))) for _ in range(5000))
    plan = packing.plan_sequences(dict(counts), 64)
    total = -(-sum(n * c for n, c in counts.items()) // 64)
    placed = packing.fix_dominating_sets(left := dict(counts), 64) + packing.best_fit(left, 64)
    assert sum(c for _, c in placed) <= total * 1.01 + 1 and len(plan)
    assert Counter({n: sum(s.count(n) * c for s, c in placed) for n in counts}) == counts


def test_mix_reaches_targets(docs, texts):
    rows = _by_id(mixing.mixed_words(docs, block_words=16))
    taken, target = Counter(), {}
    for i, r in rows.items():
        assert r.size == len(WORD.findall(texts[i] or "")) and r.taken <= 3 * r.size
        taken[i % 4] += r.taken
        target[i % 4] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_url_rules_and_trust(spark):
    link = '<a href="http://bad.test/x">x</a>'
    rows = [
        (1, "HTTP://A.Example.NET/en/x?q", None), (2, "http://b.net", ""), (3, "http://b.net/", None), (4, None, None), (5, "x", None),
        (6, "http://friend.test/", link), (7, "http://bad.test/de/", None), (8, "http://bad.test/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = (*url_filter.RULES, ("bad.test", "/de/", "block"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules).collect()}
    assert found[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[2][:3] == ("b.net", "", None) and found[3][2:] == ("net/", "block")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[6][3] == found[8][3] == "block"


def test_fingerprints(docs, texts):
    rows, order = _by_id(fingerprints.compare_with_edits(docs)), sorted(texts, reverse=True)
    for i, r in rows.items():
        text, after = texts[i] or "", texts[order[(order.index(i) + 1) % len(order)]] or ""
        half = len(text) // 2
        assert r.edited_sha256 == sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
        assert [j for j in rows if rows[j].fingerprint == r.fingerprint] == [j for j in rows if (texts[j] or "") == text]


def test_secrets(spark):
    # Made-up credentials.
    key = "q7Zt0PzL2mVx9KbR4sWn8YcJ5hGd1FuE"
    rows = [(1, f"é token=abc API_KEY: '{'ab12' * 3}' {'0f' * 12}"), (2, None), (3, f"𝒳 AKIA{'Z9' * 8} then {key} end"), (4, "plain words only")]
    found = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = lambda i: [(s.kind, rows[i - 1][1][s.start:s.end]) for s in found[i].base]
    assert spans(1) == [("assign", "API_KEY: '" + "ab12" * 3), ("hex", "0f" * 12)]
    assert spans(3) == [("access", "AKIA" + "Z9" * 8)]
    assert [rows[2][1][s.start:s.end] for s in found[3].random] == [key]
    assert not found[2].base and not found[4].base and not found[4].random


def test_languages(spark):
    rng = random.Random(2)
    kinds = {"aa": ["tion", "the", "ing", "er"], "bb": ["sch", "ung", "ei", "lich"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=2)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    frame = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    known = language.learn_languages(frame.where("doc_id < 40"))
    found = {r.doc_id: r for r in language.identify_languages(frame, known).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows) and all(0 < found[i].score <= 1 for i, *_ in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und"


def test_documents_stay_where_no_language_is_labelled(spark):
    rows = [(1, "plain words", None), (2, "12 !", None), (3, None, None), (4, "ñ", None), (5, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, frame, "").collect()} == {1, 4}


@pytest.mark.parametrize("apply", [
    exact_dedup.exact_duplicates, word_repeats.remove_repeated_passages, byte_repeats.remove_repeated_strings, jaccard_join.near_duplicates,
    packing.pack_documents, mixing.mixed_words, fingerprints.compare_with_edits, secrets.find_secrets,
    lambda d: language.identify_languages(d, language.learn_languages(d)),
])
def test_empty_and_repeated_rows(docs, apply):
    assert apply(docs.limit(0)).count() == 0
    twice = docs.where("doc_id IN (1, 3, 5)")
    twice = twice.union(twice).union(twice.withColumn("doc_id", twice.doc_id * None))
    assert apply(twice).count() >= 9


def test_exact_duplicates_stage_shuffles_texts_for_grouping_only(spark):
    rows = [(1, "a b", "x"), (2, "a b", "x"), (2, "a b", "x"), (3, "c", None), (None, None, "y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = corpus_pipeline.keep_one_of_equal_texts(spark, frame, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3], rows[4]} and kept.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*text#", plan)) == 2
