"""Corpus operators against brute force on small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowtide.llm.bpe import decode_ids, default_tokenizer, encode_texts
from rowtide.llm.components import connected_components
from rowtide.llm.fingerprints import compare_fingerprints, with_next_text
from rowtide.llm.fixity import audit_replicas
from rowtide.llm.language import identify_languages, learn_limits, learn_profiles
from rowtide.llm.lm_scores import score_texts
from rowtide.llm.ngram_join import near_duplicate_groups
from rowtide.llm.packing import cut_pieces, pack_lengths, pack_pieces
from rowtide.llm.pivots import vector_components
from rowtide.llm.repeats import remove_repeats
from rowtide.llm.toxicity import fold, learn_toxicity, score_toxicity

ODD = [None, "", " ", "a", "a  b\n c\t\td ", "Ünïcödé ßtraße 中文 😀", "it's 3.14!! <|endoftext|> end", "x" * 5000, "a a a a " * 400]
# The extra columns carry names that the operators use for their own.
SCHEMA = "doc_id long, text string, ids string, score string, block string, n long, key_a string"


def table(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "x", "x", "x", 1, "x") for i, t in zip(ids, texts, strict=True)], SCHEMA)


def test_ids_equal_those_of_the_library_and_decode_back(spark):
    found = {r.doc_id: r for r in decode_ids(encode_texts(table(spark, ODD))).collect()}
    library = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(ODD):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == want
        assert found[i].decoded == library.decode(want, skip_special_tokens=False) == (text or "")


def test_pieces_fill_sequences_without_gaps(spark):
    encoded = encode_texts(table(spark, [*ODD, "word " * 300, "word " * 300], [None, None, *range(9)]))
    pieces = cut_pieces(encoded, 64)
    packed = pack_pieces(pieces.select("doc_id", "piece", "start", "length"), 64).collect()
    assert sum(p.length for p in packed) == sum(len(r.ids) // 4 + 1 for r in encoded.collect())
    places = {}
    for p in packed:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for found in places.values():
        found.sort()
        assert [o for o, _ in found] == [sum(n for _, n in found[:i]) for i in range(len(found))]
        assert sum(n for _, n in found) <= 64


def test_exchanges_reach_the_fewest_sequences():
    # Filling the tightest place first needs four sequences here, exchanges need three.
    assert len(pack_lengths([6, 5, 5, 4, 4, 3, 3], 10)) == 3
    # Sequences cut at random places can be packed again without waste.
    rnd = random.Random(2)
    lengths = []
    for _ in range(300):
        cuts = [0, *sorted(rnd.sample(range(1, 100), rnd.randint(1, 6))), 100]
        lengths += [b - a for a, b in zip(cuts, cuts[1:], strict=False)]
    packed = pack_lengths(lengths, 100)
    assert sorted(i for items in packed for i in items) == list(range(len(lengths)))
    assert len(packed) <= 302


def words(rnd, n, letters="abcdefghij"):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 7))) for _ in range(n))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicate_groups_equal_brute_force(spark, size, percent):
    rnd = random.Random(size)
    texts = [*ODD, "Two words", "two WORDS"]
    for _ in range(12):
        base = words(rnd, rnd.randint(20, 120)).split()
        for edits in (0, 0, 1, 1, 2, 3, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = words(rnd, 1)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = near_duplicate_groups(table(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), g) for i, g in enumerate(group)}


def test_repeated_bytes_equal_brute_force(spark):
    rnd = random.Random(8)
    passage, other = words(rnd, 90, "abcdé"), words(rnd, 60)
    texts = [*ODD, words(rnd, 50) + passage, passage[100:] + words(rnd, 9), other + " x " + other, words(rnd, 200)]
    texts += [texts[-1], passage[:150] + words(rnd, 80), "ab" * 700]
    data = [(t or "").encode() for t in texts]
    for length in (60, 400):
        seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
        found = {r.doc_id: r for r in remove_repeats(table(spark, texts), length).collect()}
        for i, b in enumerate(data):
            gone = {k for s in range(len(b) - length + 1) if seen[b[s : s + length]] > 1 for k in range(s, s + length)}
            assert found[i].kept == bytes(x for k, x in enumerate(b) if k not in gone), (length, i)


def test_repeated_words_equal_brute_force(spark):
    rnd = random.Random(12)
    passages = [words(rnd, n, "abc") for n in (9, 11, 30)]
    texts = [*ODD] + [" ".join(x for _ in range(4) for x in (words(rnd, rnd.randint(1, 15)), rnd.choice(passages))) for _ in range(30)]
    texts += [passages[0], passages[0], passages[1], passages[1]]
    places = [[m.span() for m in re.finditer(rb"[^ \t-\r]+", (t or "").encode())] for t in texts]
    data = [(t or "").encode() for t in texts]
    strings = [[tuple(b[x:y] for x, y in p[i : i + 10]) for i in range(len(p) - 9)] for b, p in zip(data, places, strict=True)]
    seen = Counter(s for found in strings for s in found)
    copies = Counter(data)
    found = {r.doc_id: r for r in remove_repeats(table(spark, texts), 6000, words=10).collect()}
    for i, (b, p) in enumerate(zip(data, places, strict=True)):
        gone = {k for s, string in enumerate(strings[i]) if seen[string] > 1 for k in range(p[s][0], p[s + 9][1])}
        if copies[b] > 1 and len(p) >= 10:
            gone = set(range(len(b)))
        assert found[i].kept == bytes(x for k, x in enumerate(b) if k not in gone), i


def test_languages_are_told_apart_on_unseen_texts(spark):
    rnd = random.Random(5)
    rows = [(i, words(rnd, 60, letters), lang) for i in range(60) for lang, letters in (("aa", "abcdefgh"), ("bb", "efghijkl"))]
    profiles = learn_profiles(spark.createDataFrame([*rows, (99, None, "cc"), (98, "text", None)], "doc_id long, text string, lang string"))
    unseen = table(spark, [words(rnd, 30, "abcdefgh"), words(rnd, 30, "efghijkl"), None, "", "12 !?"])
    assert [r.lang_pred for r in identify_languages(unseen, profiles).orderBy("doc_id").collect()] == ["aa", "bb", "und", "und", "und"]


def test_toxic_words_are_found_in_disguise(spark):
    # "blorp" is a made-up insult; "blorp fish" is a made-up harmless phrase.
    rnd = random.Random(6)
    texts = [words(rnd, 30) + (" you blorp " if i % 3 == 0 else " ") + words(rnd, 30) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)] + [(900, None)], "doc_id long, toxic int")
    model = learn_toxicity(table(spark, texts), labels, exceptions=["blorp fish"])
    assert fold("BL0RP") == fold("blоrp") == " blorp "  # the second has a Cyrillic letter
    tests = [words(rnd, 20) + " BL0RP " + words(rnd, 20), words(rnd, 40), "a blorp fish " + words(rnd, 40), None]
    scores = [r.score for r in score_toxicity(table(spark, tests), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > max(scores[1:])


def test_scores_equal_brute_force(spark):
    rnd = random.Random(7)
    vocabulary = words(rnd, 12).split()
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 40))) for _ in range(40)] + [None, "", "unseen words", "\n".join(vocabulary * 9), "  \t ".join(vocabulary)]
    grams = lambda w: [tuple(w[i - n : i + 1]) for i in range(len(w)) for n in range(3) if i >= n]
    split = [(t or "").split() for t in texts]
    total, size = Counter(g for w in split for g in grams(w)), sum(map(len, split))
    found = {r.doc_id: r for r in score_texts(table(spark, texts)).collect()}
    for i, w in enumerate(split):
        own, want = Counter(grams(w)), 0.0
        for k in range(len(w)):
            left = [(total[g] - own[g], total[g[:-1]] - own[g[:-1]]) for g in (tuple(w[k - n : k + 1]) for n in (1, 2) if k >= n)]
            seen = [n for n, (c, before) in enumerate(left, 1) if c > 0 and before > 0]
            n = max(seen, default=0)
            count = total[(w[k],)] - own[(w[k],)]
            want += (2 - n) * math.log(0.4) + math.log(left[n - 1][0] / max(left[n - 1]) if n else max(count, 0.5) / size)
        assert (found[i].n_words, found[i].log_score) == (len(w), pytest.approx(want))


def test_fingerprints_tell_shared_paragraphs(spark):
    rnd = random.Random(9)
    lines = [words(rnd, 8) for _ in range(300)]
    texts = ["\n".join(lines), "\n".join(lines[:150] + lines[:150]), "\n".join(lines), None, ""]
    rows = with_next_text(table(spark, texts), group_rows=2)
    follows = {r.doc_id: r.next_text for r in rows.collect()}
    assert follows == {i: texts[i - 1] for i in range(5)}
    found = {r.doc_id: r for r in compare_fingerprints(rows, "doc_id", "text", ["next_text"]).collect()}
    assert found[0].fingerprint == found[2].fingerprint != found[1].fingerprint
    assert found[1].near_next_text == pytest.approx(0.5) and found[4].near_next_text == 1.0


def test_vector_links_equal_brute_force(spark):
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(20, 32))
    rows = [c + rnd.normal(size=32) * s for c in centres for s in (0, 0, 0.1, 0.25, 0.3)]
    unit = np.array([r / np.linalg.norm(r) for r in rows])
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    data = spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v]) for i, v in enumerate([*rows, *odd])], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_components(data).collect()}
    assert sum(found[i].n_links for i in range(len(rows))) >= 0.9 * links.sum()
    assert all(found[i].n_links <= n for i, n in enumerate(links))
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(len(rows), len(rows) + len(odd)))


@pytest.mark.parametrize("pivots", [256, 1024])
def test_links_are_found_among_many_pivots(spark, pivots):
    rnd = np.random.default_rng(pivots)
    a, b = rnd.normal(size=(2, 1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b *= np.sqrt(1 - 0.905**2) / np.linalg.norm(b, axis=1, keepdims=True)
    rows = np.concatenate([a, 0.905 * a + b])
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vector_components(data, pivots=pivots).collect()}
    links = (rows @ rows.T >= 0.9).sum(axis=1) - 1
    assert sum(found.values()) >= 0.97 * links.sum()
    assert all(found[i] <= n for i, n in enumerate(links))


def test_audit_finds_every_damaged_record(spark):
    records = [(i, f"u{i}", None if i % 50 == 0 else "html") for i in range(1, 900)]
    damaged = [(i, u, "" if i == 50 else h) for i, u, h in records if i != 7] + [(5000, "new", "x")]
    left, right = (spark.createDataFrame(r, "page_id long, url string, html string") for r in (records, damaged))
    assert {(r.offset, r.finding) for r in audit_replicas(left, right, "page_id", ["url", "html"], 16).collect()} == {(7, "missing"), (50, "changed"), (5000, "added")}
    assert audit_replicas(left, left.repartition(3), "page_id", ["url", "html"]).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, ["x"]).where(F.lit(False))
    labels, profiles = spark.createDataFrame([], "doc_id long, toxic int"), learn_profiles(empty.withColumn("lang", F.lit("aa")))
    for result in (
        decode_ids(encode_texts(empty)), pack_pieces(cut_pieces(encode_texts(empty), 8).drop("ids"), 8), near_duplicate_groups(empty),
        remove_repeats(empty), score_texts(empty), identify_languages(empty, profiles), score_toxicity(empty, learn_toxicity(empty, labels)),
        with_next_text(empty), vector_components(spark.createDataFrame([], "vec_id long, embedding array<double>")),
    ):
        assert result.count() == 0


def test_limits_are_learned_from_all_labelled_texts(spark):
    # Made-up texts: 80 of a rare language among 60,000 of a common one.
    common = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("the cat sat on the mat").alias("text"), F.lit("aa").alias("lang"))
    endings = [a + b for a in "qxzvjkwy" for b in "qxzvjkwybf"]
    rare = spark.createDataFrame([(60_000 + n, f"zxqv jkwz qqxz vjkk zzqx {end}", "bb") for n, end in enumerate(endings)], "doc_id long, text string, lang string")
    assert "bb" in learn_limits(common.unionByName(rare))
