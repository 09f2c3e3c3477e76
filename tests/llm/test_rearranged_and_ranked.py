"""Near-duplicate groups, fill-in-the-middle and ranked search against brute force, on small made-up rows."""

import hashlib
import math
import random
import re

import pytest

from larkspur.llm import fill_middle, ranked_search, tensored_minhash

SCHEMA = "doc_id long, text string, lang string, n string, score string"
WORDS = [a + b for a in "ka lo mi nu re sa te vi".split() for b in "bar dun fel gor hin jal kem lun mor nis".split()]


def _prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _edited(text, seed, share):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split())


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up odd rows: NULLs, blanks, ties, copies, chains of near copies, markers, long texts, clashing columns."""
    base, other = _prose(1, 200), _prose(2, 400)
    texts = [base, base, base.upper(), None, "", " \n\t ", "two words", "TWO  words", "é" * 40 + " Ünï", other, "a\nb\nc", "\n\n", "x<P>y\nz",
             "a\n<S\nb<\n", _prose(3, 20_000), other + "\n" + _prose(4, 30), "Kabar kabar,KABAR-lodun\x00mifel", "1 2 3"]
    texts += [_edited(base, seed, share) for seed, share in enumerate([0.01, 0.02, 0.03, 0.05, 0.08] * 12)]
    chain = [other]
    for seed in range(12):
        chain.append(_edited(chain[-1], seed, 0.04))
    texts += chain[1:]
    rows = [(i * 3, t, "en", "n", "s") for i, t in enumerate(texts)] + [(0, base, "en", "n", "s")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups_match_brute_force(docs, empty):
    sets = {}
    for r in docs.collect():
        words = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    rows = tensored_minhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    assert {tuple(r) for r in rows} == {(i, len(sets[i]), top(i), top(i) == i) for i in sets}
    assert tensored_minhash.near_duplicate_groups(empty).count() == 0


def test_groups_keep_documents_without_an_id(spark):
    rows = tensored_minhash.near_duplicate_groups(spark.createDataFrame([(None, "a b c"), (4, "a b c"), (2, "a b c")], "doc_id long, text string"))
    assert {tuple(r) for r in rows.collect()} == {(None, 1, None, True), (4, 1, 2, False), (2, 1, 2, True)}


def _middle(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    p, m, s = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_rearranged_documents_match_brute_force_and_are_restored(docs, empty):
    rows = fill_middle.restore(fill_middle.fill_in_middle(docs)).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _middle(r.doc_id, texts[r.doc_id])
        assert r.restored == texts[r.doc_id]
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(empty).count() == 0


def test_rates_leave_documents_plain_or_choose_the_form(docs):
    assert {r.form for r in fill_middle.fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert {r.form for r in fill_middle.fill_in_middle(docs, spm_rate=0).collect()} == {"plain", "psm"}


def test_pieces_are_cut_and_joined():
    table = fill_middle.cut(fill_middle.cut([(b"abcdef", 0, 6)], 4), 4)
    assert fill_middle.joined(table) == b"abcdef" and [t[2] - t[1] for t in table] == [4, 0, 2]
    with pytest.raises(ValueError):
        fill_middle.cut(table, 7)


def _ranked(texts, query, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = [(i, term.findall((t or "").translate(lower))) for i, t in texts]
    count, total = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    scores = []
    for i, terms in found:
        score = 0
        for t in set(term.findall((query or "").translate(lower))):
            df = sum(t in other for _, other in found)
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
            score += weight * ((1_000_000_000 * terms.count(t)) // (1000 * terms.count(t) + 8 * (10 + (90 * len(terms) * count) // total)))
        if score > 0:
            scores.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("shard", [1, 4_000_000])
def test_ranked_search_matches_brute_force(spark, docs, empty, shard):
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    asked = {1: _prose(1, 30), 2: "kabar", 3: None, 4: "", 5: "nowhere TWO ünï 1", 6: _prose(9, 60), 7: "é" * 40}
    queries = spark.createDataFrame([*asked.items(), (2, "KABAR!"), (None, "kabar")], "item_id long, text string")
    got = {}
    for r in ranked_search.ranked_search(docs, queries, shard_size=shard).collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    wanted = {item: _ranked(texts, query, 10) for item, query in asked.items()}
    assert {item: sorted(rows) for item, rows in got.items()} == {item: rows for item, rows in wanted.items() if rows}
    assert ranked_search.ranked_search(empty, queries).count() == 0
    assert ranked_search.ranked_search(docs, queries.limit(0)).count() == 0


def test_queries_in_several_passes_find_the_same(spark, docs, monkeypatch):
    queries = spark.createDataFrame([(i, _prose(i, 20)) for i in range(6)], "item_id long, text string")
    whole = sorted(map(tuple, ranked_search.ranked_search(docs, queries).collect()))
    monkeypatch.setattr(ranked_search, "MOST_TERMS", 30)
    assert sorted(map(tuple, ranked_search.ranked_search(docs, queries).collect())) == whole
