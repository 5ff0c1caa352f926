"""Corpus jobs over small folders of tables made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from rowtide.llm.fingerprints import PLACE, choose_edges, paragraphs, with_next_text
from rowtide.llm.jobs import fingerprint_documents, remove_repeated_passages, score_document_fluency, score_document_toxicity
from rowtide.llm.toxicity import ToxicityModel, learn_toxicity


def words(rnd, n, letters="abcdefghij"):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 7))) for _ in range(n))


def folder_of(spark, path, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_phrases_hold_the_words_beside_an_entry():
    model = ToxicityModel({" blor": 2.0, " zug ": 2.0}, (), ())
    found = lambda text: model.phrases(text, model.automaton())
    assert found(" a blorp fish zug ") == {" a blorp ", " blorp fish ", " fish zug "}
    assert found(" zug ") == found("  ") == set()
    assert found(" zug zug ") == {" zug zug "}


def test_harmless_phrases_excuse_a_toxic_word(spark, tmp_path):
    # "blorp" is a made-up insult, and "blorp fish" a made-up animal that harmless texts mention.
    rnd = random.Random(1)
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    rows = [(i, words(rnd, 15) + (" you blorp ", " blorp fish ", " ")[i % 3] + words(rnd, 15)) for i in range(600)] + [(600, None), (601, "")]
    labels = [(i, int(i % 3 == 0)) for i in range(600)]
    folder = folder_of(spark, tmp_path, documents=(rows, "doc_id long, text string"), labels=(labels, "doc_id long, toxic int"))
    found = {r.doc_id: r for r in score_document_toxicity(spark, folder).collect()}
    assert all(r.held_out == held_out(i) and r.predicted == int(r.score >= 0.5) and 0 <= r.score <= 1 for i, r in found.items())
    assert all(found[i].predicted == int(i < 600 and i % 3 == 0) for i in range(602) if held_out(i) or i >= 600)


def test_phrases_that_toxic_texts_hold_excuse_nothing(spark):
    rnd = random.Random(2)
    texts = [words(rnd, 15) + (" you blorp " if i % 2 or i < 40 else " ") + words(rnd, 15) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = learn_toxicity(docs, spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int"))
    assert model.weights and " you blorp " not in model.exceptions


def shared(a, b):
    """The share of paragraphs, copies counted, that two texts have in common."""
    a, b = paragraphs(a), paragraphs(b)
    both = sum(min(a.count(p), b.count(p)) for p in set(a))
    return 2 * both / (len(a) + len(b)) if a or b else 1.0


def test_documents_are_compared_with_their_edits_and_neighbours(spark, tmp_path):
    rnd = random.Random(3)
    lines = [words(rnd, 6) for _ in range(80)]
    texts = {i * 5 - 20: "\n".join(rnd.choices(lines, k=rnd.randint(0, 30))) for i in range(40)} | {2**62: "far é😀 off", 7: None, 8: ""}
    folder = folder_of(spark, tmp_path, documents=(list(texts.items()), "doc_id long, text string"))
    found = {r.doc_id: r for r in fingerprint_documents(spark, folder).collect()}
    ids = sorted(texts, reverse=True)
    prints = {}
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, following = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert found[i].near_edited == pytest.approx(shared(text, edited)) and found[i].near_next == pytest.approx(shared(text, following))
        assert prints.setdefault(text, found[i].fingerprint) == found[i].fingerprint
        assert prints.setdefault(edited, found[i].edited_fingerprint) == found[i].edited_fingerprint


def test_groups_follow_the_rows_and_not_the_ids(spark):
    ids = [*range(3000), 2**62, -(2**62), *[5] * 900, *[None] * 900]
    rows = spark.createDataFrame([(i, f"{i} {n}", 1, 1) for n, i in enumerate(ids)], "doc_id long, text string, place int, group int")
    placed = with_next_text(rows, group_rows=100)
    follows = {r.text: r.next_text for r in placed.collect()}
    assert len(follows) == len(ids)
    # Following the links from one text leads through all of them, in descending order of ids, and back.
    chain, text = [], next(t for t in follows if t.startswith(str(2**62)))
    for _ in ids:
        chain.append(text)
        text = follows[text]
    assert text == chain[0] and len(set(chain)) == len(ids)
    named = [int(t.split()[0]) for t in chain if not t.startswith("None")]
    assert named == sorted(named, reverse=True) and all(t.startswith("None") for t in chain[len(named) :])


def test_edges_deal_rows_evenly_whatever_their_ids(spark):
    rnd = random.Random(4)
    places = [(1, i, rnd.getrandbits(62)) for i in [*range(5000), 2**62, *[77] * 5000]] + [(0, 0, rnd.getrandbits(62)) for _ in range(5000)]
    edges = choose_edges(spark.createDataFrame([(p,) for p in places], "place struct<named: long, id: long, hash: long>"), 30)
    sizes = np.bincount(np.searchsorted(edges[::-1], np.array(places, PLACE)))
    assert 25 <= len(edges) <= 35 and sizes.max() < 3 * len(places) / 30


def test_fluency_is_the_mean_of_each_word(spark, tmp_path):
    rows = [(i, "the same few words come again and again") for i in range(5)] + [(5, "unseen"), (6, None)]
    found = {r.doc_id: r for r in score_document_fluency(spark, folder_of(spark, tmp_path, documents=(rows, "doc_id long, text string"))).collect()}
    assert found[6].mean_log_score is None and found[6].n_words == 0
    assert found[0].mean_log_score == pytest.approx(found[0].log_score / 8) and found[0].mean_log_score > found[5].mean_log_score


def test_documents_with_short_repeated_passages_are_named(spark, tmp_path):
    rnd = random.Random(31)
    passages = [words(rnd, n, "abc") for n in (49, 50, 51, 52, 70)]
    brief = " ".join(rnd.choices("abcdefgh", k=60))
    texts = [None, "", brief, brief, words(rnd, 200), f"{brief[:99]} {words(rnd, 9)} {brief[:99]}", f"x {brief[:101]} y", "z " * 52]
    for passage in passages:
        # White space between the words does not matter.
        texts += [f"{words(rnd, 20)} {passage} {words(rnd, 20)}", f"{words(rnd, 5)}\n{passage.replace(' ', '  ')}"]
    long = words(rnd, 150)
    texts += [long + " end", "begin " + long, f"{words(rnd, 30)} {' '.join(long.split()[40:92])}"]
    split = [re.findall(r"[^ \t-\r]+", t or "") for t in texts]
    strings = [[tuple(w[i : i + 51]) for i in range(len(w) - 50)] for w in split]
    seen = Counter(s for found in strings for s in found)
    want = {i: int(any(seen[s] > 1 for s in found)) for i, found in enumerate(strings)}
    folder = folder_of(spark, tmp_path, documents=(list(enumerate(texts)), "doc_id long, text string"))
    found = remove_repeated_passages(spark, folder).collect()
    assert {r.doc_id: r.has_repeats for r in found} == want
    assert 5 < sum(want.values()) < len(texts) - 5
    assert {r.doc_id for r in found if r.n_removed} == {len(texts) - 3, len(texts) - 2}
