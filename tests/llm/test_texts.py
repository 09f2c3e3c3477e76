"""Operators on training text against brute force, exact round trips and held-out accuracy on small made-up rows."""

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larkspur.llm import (
    fingerprints, language, mixing, neighbour_quality, piece_transducer, quality_rules, repeated_passages, repeated_strings,
    shingle_join, token_files, toxicity,
)
from larkspur.llm.texts import flat_strings

SCHEMA = "doc_id long, text string, lang string, source string, score string"
WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll larch marsh north ocean pines quartz ridge".split()


def _prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, empty, short and very long texts, copies, near copies, periodic text, a clashing column."""
    base = _prose(1, 120)
    texts = [base, base, base + " extra", None, "", "   ", "two words", "é" * 300, "tick tock " * 60, _prose(2, 20_000),
             _prose(3, 60) + "\n" + base, "a  b\n\n c ", "12 34"]
    rows = [(i * 3, t, "en", ("a", "b", None)[i % 3], "x") for i, t in enumerate(texts)] + [(0, base, "en", "a", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _texts(docs):
    return sorted({(r.doc_id, r.text or "") for r in docs.collect()})


def _groups(docs):
    """Each document's number of shingles and the smallest document reachable, by comparing all pairs."""
    sets = {}
    for i, text in _texts(docs):
        words = text.encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    before = None
    while before != root:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_match_brute_force(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == _groups(docs)
    assert shingle_join.near_duplicates(empty).count() == 0


def test_near_copies_in_many_fragments_match_brute_force(spark):
    """Near copies of one text, a chain whose ends differ, and documents that share only a part."""
    base, chain = _prose(7, 150).split(), [f"{w}{i}" for i, w in enumerate(_prose(8, 200).split())]
    texts = []
    for i in range(150):
        words = list(base)
        for at in random.Random(i).sample(range(len(words)), i % 5):
            words[at] = f"edit{i}"
        texts.append(" ".join(words))
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 100, 8)]
    texts += [" ".join(base[:75]) + " " + _prose(100 + i, 75) for i in range(30)]
    order = random.Random(3).sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame(list(zip(order, texts)), "doc_id long, text string").repartition(3)
    expected = _groups(docs)
    assert 30 < len({root for _, root in expected.values()}) < 60
    for size in (shingle_join.FRAGMENT_SHINGLES, 500):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs, size).collect()}
        assert got == expected


def _without_repeats(docs):
    seen, expected = set(), {}
    for i, text in _texts(docs):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        expected[i] = len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()
    return expected


def test_shared_shingles_are_stored_from_rare_to_common():
    pack = lambda values, kind: np.array(values, kind).tobytes()
    batch = pa.RecordBatch.from_pylist([
        {"bucket": 0, "ids": pack([7, 5, 7], "<i8"), "shingles": pack([1, 2, 3], "<i8"), "spread": pack([9, 2, 4], "<i4")},
        {"bucket": 0, "ids": pack([5, 7], "<i8"), "shingles": pack([1, 2], "<i8"), "spread": pack([9, 2], "<i4")}])
    found = pa.Table.from_batches(shingle_join._by_document(iter([batch]))).to_pylist()
    assert found == [{"doc_id": 5, "shingles": [2, 1]}, {"doc_id": 7, "shingles": [2, 3, 1]}]


def test_repeated_passages_match_brute_force(docs, empty):
    for fragment_bytes in (repeated_passages.FRAGMENT_BYTES, 3000):
        found = repeated_passages.remove_repeats(docs, ["doc_id"], fragment_bytes=fragment_bytes).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == _without_repeats(docs)
    assert repeated_passages.remove_repeats(empty, ["doc_id"]).count() == 0


def test_a_phrase_in_a_third_of_all_documents_is_searched_in_many_shards(spark):
    phrase = "this phrase of seventy bytes stands in every third document of them all"
    text = lambda i: f"{_prose(i, 30)} {phrase} {_prose(i % 200 + 900, 30)}" if i % 3 == 0 else _prose(i, 60)
    docs = spark.createDataFrame([(i, text(i)) for i in range(900)], "doc_id long, text string").repartition(3)
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    listed = repeated_passages.listed_stretches(keyed, 20).where("NOT copied").select(F.explode("hashes").alias("hash"))
    assert listed.groupBy("hash").count().where("count > 20").count() == 0
    found = repeated_passages.remove_repeats(docs, ["doc_id"], 20).collect()
    expected = _without_repeats(docs)
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected
    assert sum(removed for _, removed, _ in expected.values()) > 0


def test_suffix_sorter_matches_brute_force_with_a_queue_on_disk():
    draw = random.Random(5)
    for _ in range(60):
        length, letters = draw.choice([2, 3, 5, 9]), draw.choice([b"a", b"ab", b"abc", bytes(range(256))])
        parts = [bytes(draw.choices(letters, k=draw.randint(length, 30))) for _ in range(6)]
        ids, starts = np.array([draw.randint(0, 3) for _ in parts]), np.array([draw.randint(0, 4) * 40 for _ in parts])
        first = {}
        places = [(p[k : k + length], (i, s + k), (r, k)) for r, (p, i, s) in enumerate(zip(parts, ids, starts))
                  for k in range(len(p) - length + 1)]
        for string, at, _ in places:
            first[string] = min(first.get(string, at), at)
        row, place = repeated_strings.later_strings(pa.array(parts, pa.binary()), ids, starts, length, memory=200)
        assert list(zip(row.tolist(), place.tolist())) == [where for string, at, where in places if first[string] < at]


def test_token_archive_round_trip(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    token_files.write_archive(docs, f"{tmp_path}/a", path)
    got = token_files.read_archive(spark, f"{tmp_path}/a", token_files.checksum, "crc long").orderBy("start").collect()
    start, expected = 0, []
    for i, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        ids = plain.encode(text, add_special_tokens=False).ids + [token_files.END_ID]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == expected
    token_files.write_archive(empty, f"{tmp_path}/b", path)
    assert token_files.read_archive(spark, f"{tmp_path}/b", token_files.checksum, "crc long").count() == 0


def test_words_met_before_are_kept_as_ids_in_a_row(monkeypatch):
    monkeypatch.setattr(token_files, "MEMO_WORDS", 12)
    encoder = token_files.WordwiseTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for seed in range(8):
        texts = [_prose(seed, 6), "", "a", "two  spaces", _prose(seed, 3) + " " + WORDS[seed] * 2]
        ids, count = encoder.encode(pa.array(texts))
        whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert ids.tolist() == sum(whole, []) and count.tolist() == [len(w) for w in whole]
        assert len(encoder.size) == len(encoder.memo) < 30 and encoder.size.sum() == len(encoder.ids)


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    assert (counts * token_files.code_lengths(counts, 16)).sum() == 363
    lengths = token_files.code_lengths(counts, 5)
    assert lengths.max() <= 5 and np.isclose((0.5**lengths).sum(), 1)


def test_pieces_equal_the_library_and_decode_back(docs, empty):
    from sentencepiece import SentencePieceProcessor

    model = piece_transducer.default_model()
    plain = SentencePieceProcessor(model_file=model)
    for r in piece_transducer.with_pieces(docs, model, ["text"]).collect():
        assert list(r.piece_ids) == plain.encode(r.text or "")
        assert r.decoded == (r.text or "")
    assert piece_transducer.with_pieces(empty, model, ["doc_id"]).count() == 0


def test_words_that_come_again_are_encoded_once(monkeypatch):
    monkeypatch.setattr(piece_transducer, "MEMO_WORDS", 5)
    transducer = piece_transducer.PieceTransducer(piece_transducer.default_model())
    encoded, ids = [], transducer._ids
    monkeypatch.setattr(transducer, "_ids", lambda word: encoded.append(word) or ids(word))
    for i in range(0, len(WORDS) - 3, 3):
        transducer.encode(pa.array(["again and " + " ".join(WORDS[i : i + 3])]))
    assert len(encoded) == len(set(encoded)) and len(transducer.memo) + len(transducer.older) < 20


def test_mix_meets_targets(spark, empty):
    rows = [(i, _prose(i, 5 + i % 40), "en", "abcd"[min(i % 10, 3)], "x") for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5))
    by_source = mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert abs(sum(r.target for r in by_source) - 1.5 * sum(r.size for r in by_source)) < 1
    assert all(r.target <= 2 * r.size + 1e-6 and abs(r.taken - r.target) <= 45 for r in by_source)
    assert sorted(mixed.select("doc_id", "taken").collect()) == sorted(mixed.select("doc_id", "taken").collect())
    assert mixing.mix_sources(empty).count() == 0


def test_mix_takes_each_source_in_the_order_of_its_keys_without_moving_documents(spark):
    rows = [(i, _prose(i, 5 + i % 40), "en", ("a", None)[i % 2], "x") for i in range(400)]
    rows += [(1000 + i % 3, _prose(i % 3, 30), "en", "b", "x") for i in range(300)]  # repeated rows share a key
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5))
    plain = mixing.mix_sources(spark.createDataFrame(rows[:400], SCHEMA).repartition(5))
    assert "hashpartitioning" not in plain._jdf.queryExecution().executedPlan().toString()
    found = mixed.collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted(r[:2] for r in rows)
    for source in ("a", "b", None):
        mine = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 23, source


def test_passages_of_many_texts_are_hashed_in_little_memory():
    texts = pa.array([_prose(i, 600) for i in range(500)])
    tracemalloc.start()
    found = repeated_passages.stretches(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    one_by_one = [repeated_passages.stretches(texts.slice(i, 1)) for i in range(len(texts))]
    assert np.array_equal(found[1], np.repeat(np.arange(len(texts)), [len(x[0]) for x in one_by_one]))
    for k in (0, 2, 3, 4):
        assert np.array_equal(found[k], np.concatenate([x[k] for x in one_by_one]))
    assert peak < 50 << 20


def test_quality_rules(docs, spark, empty):
    clean = [(i, _prose(i, 60), None, None, None) for i in range(200)]
    junk = [(1000 + i, " ".join(w + "%%%" for w in _prose(i, 60).split()), None, None, None) for i in range(20)]
    judged = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(clean + junk, SCHEMA)).collect()}
    assert all(judged[i] for i in range(200)) and not any(judged[1000 + i] for i in range(20))
    for r in quality_rules.judge(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = (r.text or "").encode().split()
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        again = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)} if len(words) < 1000 else None
        assert r.n_words == len(words) and r.word_chars == sum(len(w.decode()) for w in words)
        assert again is None or r.n_repeat_words == len(again)
    assert quality_rules.judge(empty).count() == 0


def test_fingerprints_add_up_and_follow_edits(docs, empty):
    one, other, both, turned = (fingerprints.fingerprints(flat_strings(pa.array([t]))) for t in ("a b c d", "e f", "a b c d\ne f", "e f\na b c d"))
    for lane in (0, 1):
        assert (one[lane] + other[lane] == both[lane]).all() and (both[lane] == turned[lane]).all()
    order = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (-r[0], r[1]))
    expected = sorted((i, hashlib.sha256(fingerprints.edited(t, order[(k + 1) % len(order)][1]).encode()).hexdigest()) for k, (i, t) in enumerate(order))
    found = fingerprints.fingerprint_documents(docs)
    assert sorted((r.doc_id, r.edited_sha256) for r in found.collect()) == expected
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_likeness_of_very_long_repetitive_texts():
    long = flat_strings(pa.array(["tock " * 40_000, _prose(5, 50)]))
    assert fingerprints.compare(long)[4][0].as_py() > 0.9


def test_language_learns_and_handles_odd_texts(docs, empty):
    draw = random.Random(3)
    make = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(40))
    net = language.train([make("abcdefg") for _ in range(80)] + [make("stuvwxyz") for _ in range(80)], ["one"] * 80 + ["two"] * 80)
    best, share = net.predict(flat_strings(pa.array([make("abcdefg"), make("stuvwxyz")])))
    assert [net.languages[i] for i in best] == ["one", "two"] and share.min() > 0.9
    found = {r.doc_id: r for r in language.predict_language(docs, net, ("doc_id", "score")).collect()}
    assert {found[i].lang_pred for i in (9, 12, 15, 36)} == {"und"} and found[9].score == 0
    assert language.predict_language(empty, language.train([], [])).count() == 0


def test_toxic_words_are_found_and_located(docs, empty):
    # "grubnik" and "foulard" stand for insults; they are made up for the test.
    draw = random.Random(4)
    plant = lambda i: _prose(i, 30) + f" {draw.choice(['grubnik', 'foulard'])} " + _prose(i + 1, 30) + " grubnik, " + _prose(i + 2, 9)
    model = toxicity.train([plant(i) for i in range(60)] + [_prose(i, 70) for i in range(500, 900)], [1] * 60 + [0] * 400)
    text = _prose(77, 30) + " foulard " + _prose(78, 10) + " grubnik " + _prose(79, 5)
    score, spans = model.score(flat_strings(pa.array([text, _prose(80, 70), ""])))
    assert score[0].as_py() > 0.5 > max(score[1].as_py(), score[2].as_py())
    assert [text[s["start"] : s["end"]] for s in spans[0].as_py()] == ["foulard", "grubnik"]
    assert toxicity.score_toxicity(docs, model).where("score >= 0.5").count() == 0
    assert toxicity.score_toxicity(empty, toxicity.train([], [])).count() == 0


def test_insults_of_late_segments_are_learned(spark):
    # "grubnik" and "foulard" stand for insults; they are made up for the test.
    many = [" ".join(f"{_prose(i * 50 + k, 39)} grubnik" for k in range(50)) for i in range(40)]
    few = [f"{_prose(i + 5000, 30)} foulard {_prose(i + 6000, 30)}" for i in range(60)]
    model = toxicity.train(many + few + [_prose(i, 400) for i in range(7000, 7400)], [1] * 100 + [0] * 400)
    text = _prose(77, 30) + " foulard " + _prose(78, 10)
    spans = model.score(flat_strings(pa.array([text])))[1][0].as_py()
    assert [text[s["start"] : s["end"]] for s in spans] == ["foulard"]


def test_insults_far_into_long_texts_are_learned(spark, tmp_path):
    # "grubnik" stands for an insult; it is made up for the test.
    texts = [_prose(i, 4000) + " grubnik " + _prose(i + 100, 20) for i in range(60)] + [_prose(i, 700) for i in range(200, 500)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = toxicity.document_toxicity(spark, str(tmp_path)).where("size(spans) > 0").collect()
    assert sorted(r.doc_id for r in found) == list(range(60))


def test_marginals_over_runs_equal_word_by_word():
    model = toxicity.ToxicChain(chain=np.array([-1.0, -0.7, 0.3, 0.9]))
    marked, bonus = np.array([2, 3, 7]), np.array([2.0, -0.5, 3.0])
    emission = np.full((1, 10), -1.0)
    emission[0, marked] += bonus
    dense = toxicity._dense_marginals(emission, model.moves())[0][0, marked]
    toxic, total = model.marginals(bonus - 1.0, np.array([2, 0, 3]), np.array([0, 3]), np.array([2]))
    assert np.allclose(toxic, dense) and np.allclose(total, dense.sum())


def test_neighbours_vote(docs, empty):
    junk = [" ".join(w + "###" for w in _prose(i, 40).split()) for i in range(60)]
    model = neighbour_quality.train([_prose(i, 40) for i in range(60)] + junk[:50], [1] * 60 + [0] * 50)
    score = model.score(flat_strings(pa.array([_prose(99, 40), junk[55], ""])))
    assert score[0] > 0.8 and score[1] < 0.2 and 0 <= score[2] <= 1
    assert neighbour_quality.score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    assert neighbour_quality.score_quality(empty, neighbour_quality.train([], [])).count() == 0


def test_junk_far_into_long_labelled_texts_counts(spark, tmp_path):
    # The corrupted words are made up for the test.
    junk = " ".join(w + "###" for w in _prose(3, 9000).split())
    texts = [_prose(i, 4000) + junk if i < 60 else _prose(i, 4000) for i in range(120)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= 60)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = neighbour_quality.document_quality_votes(spark, str(tmp_path)).collect()
    assert all((r.score > 0.9) if r.doc_id >= 60 else (r.score < 0.1) for r in found)
