"""Stages of the corpus pipeline on small texts made up for the tests."""

import random

import corpus_pipeline as pipeline


def words(rnd, n, letters="abcdefghij", longest=7):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, longest))) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, len(t)) for i, t, lang in rows], "doc_id long, text string, lang string, n_chars long")


def test_passages_of_51_short_words_are_cut_and_of_50_stay(spark):
    rnd = random.Random(3)
    long, short = words(rnd, 51, longest=3), words(rnd, 50, longest=3)
    own = [words(rnd, 40) for _ in range(8)]
    texts = [f"{own[0]} {long} {own[1]}", f"{own[2]}\n{long}\n{own[3]}", f"{own[4]} {short} {own[5]}", f"{own[6]} {short} {own[7]}"]
    left = pipeline.cut_repeated_passages(spark, documents(spark, [(i, t, "aa") for i, t in enumerate(texts)]), "")
    assert len(long) < 200
    assert {r.doc_id: r.text for r in left.collect()} == {0: f"{own[0]}  {own[1]}", 1: f"{own[2]}\n\n{own[3]}", 2: texts[2], 3: texts[3]}


def test_gibberish_and_unlearned_languages_are_left_out(spark):
    # Made-up languages: each has a vocabulary of its own, and gibberish has none.
    rnd = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabularies = [words(rnd, 80, letters).split() for _ in range(4)]
    text = lambda v: " ".join(rnd.choices(v, k=80))
    rows = [(i, text(vocabularies[i % 3]), "abc"[i % 3]) for i in range(600)]
    rows += [(i, text(vocabularies[3]), None) for i in range(1000, 1020)]
    rows += [(i, words(rnd, 80, letters), None) for i in range(2000, 2020)] + [(3000, "12 !?", None)]
    left = {r.doc_id for r in pipeline.keep_known_languages(spark, documents(spark, rows), "").collect()}
    assert len(left & set(range(600))) >= 580
    assert len([i for i in left if i >= 1000]) <= 2


def test_documents_stay_if_no_language_is_named(spark):
    rows = [(1, "some text", None), (2, "12 !?", None), (3, "中文", None)]
    assert {r.doc_id for r in pipeline.keep_known_languages(spark, documents(spark, rows), "").collect()} == {1, 3}


def test_one_of_repeated_rows_and_null_ids_keeps_its_text(spark):
    rnd = random.Random(5)
    texts = [words(rnd, 120) for _ in range(5)]
    ids = [(7, 0), (7, 0), (None, 1), (None, 1), (None, 2), (4, 2), (9, 2), (7, 3), (None, 4)]
    docs = documents(spark, [(i, texts[t], "aa") for i, t in ids] + [(20, "", "aa"), (21, "", "aa")])
    one = pipeline.keep_one_of_each_group(spark, docs, "")
    left = pipeline.cut_repeated_passages(spark, one, "")
    want = [(7, texts[0]), (None, texts[1]), (4, texts[2]), (7, texts[3]), (None, texts[4]), (20, ""), (21, "")]
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted((i or 0, t) for i, t in want)
