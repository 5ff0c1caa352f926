"""Fill-in-the-middle texts, common lines and hard negatives against brute force on rows made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm.infill import exchange, fill_in_middle, restore_middle
from rowtide.llm.jobs import drop_boilerplate_lines, rearrange_documents
from rowtide.llm.lines import LineRuns, drop_common_lines
from rowtide.llm.negatives import Coded, encode, hard_negatives, intervals

SPACE = " \t\n\x0b\x0c\r"
NOTICE = "  All rights reserved, every word of THIS page is ours.\t"
ACCENTS = "é" * 39
ODD = [None, "", "\n", "\n\n", "one line", "a\n\nb\n", "ünï\ncödé 😀\n中文", "has <S> inside\nand more", "ends with <\n<P\n<M", "x\r\ny z\n", "long " * 40000 + "\nend"]
SHARED = [f"{i}\n{NOTICE}\n{ACCENTS}\n{ACCENTS}é\nshort" for i in range(6)] + [NOTICE.strip().upper(), f"{NOTICE}\n{NOTICE}"]
# The extra columns carry names that the operators use for their own.
EXTRA = ["output", "line", "id", "kept", "data", "form", "row"]


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in EXTRA})


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = ODD + SHARED
    table(spark, list(enumerate(texts))).write.parquet(f"{folder}/documents.parquet")
    return folder, dict(enumerate(t or "" for t in texts))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exchange_is_undone_by_exchanging_back():
    data = bytearray(b"..abcde12..")
    exchange(data, 2, 7, 9)
    assert data == b"..12abcde.."
    exchange(data, 2, 4, 9)
    assert data == b"..abcde12.."


def test_rearranged_documents_follow_their_draws_and_come_back(spark, documents):
    folder, texts = documents
    found = {r.doc_id: tuple(r)[1:] for r in rearrange_documents(spark, folder).collect()}
    forms = set()
    for i, text in texts.items():
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digits = sha(f"7:{i}")
        h = [int(digits[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
        want = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
        sizes = (len(prefix), len(middle))
        if not text or "<S>" in text:
            want, sizes = ("plain", text), (None, None)
        assert found[i] == (len(lines), want[0], *sizes, sha(want[1]), sha(text)), i
        forms.add(want[0])
    assert forms == {"plain", "psm", "spm"}


def test_rearranging_takes_odd_ids_shares_and_empty_tables(spark):
    rows = [(None, "a\nb\nc"), (None, "a\nb\nc"), (5, None)] + [(i, "a\nb\nc\n") for i in range(100)]
    made = fill_in_middle(table(spark, rows), percent=50, suffix_first=0)
    forms = defaultdict(int)
    for r in made.collect():
        forms[r.form] += 1
    assert set(forms) == {"plain", "psm"} and 30 < forms["psm"] < 70
    assert sorted(str(r.restored) for r in restore_middle(made).collect()) == sorted(t or "" for _, t in rows)
    assert fill_in_middle(table(spark, [])).count() == 0
    with pytest.raises(ValueError, match="sentinels"):
        fill_in_middle(table(spark, rows), sentinels=("<<", "<S>", "<M>"))


def without_common(rows, least_chars, least_docs):
    key = lambda line: line.strip(SPACE).translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(i)
    kept = []
    for i, text in rows:
        lines = (text or "").split("\n")
        last = lambda k: max((h for h in holders[k] if h is not None), default=None)
        left = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_docs or last(key(x)) == i]
        kept.append((i, len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(kept, key=str)


def test_boilerplate_lines_stay_in_one_document(spark, documents):
    folder, texts = documents
    want = [(i, n, dropped, sha(kept)) for i, n, dropped, kept in without_common(texts.items(), 40, 5)]
    found = sorted((tuple(r) for r in drop_boilerplate_lines(spark, folder).collect()), key=str)
    assert found == want
    assert sum(r[2] for r in found) == 5 + 7  # the long accented line in 6 documents, the notice in 8


@pytest.mark.parametrize("batches", [1, 3, 5])
def test_common_lines_do_not_depend_on_batches(spark, batches):
    rnd = random.Random(batches)
    lines = [f"{'x' * rnd.randint(1, 9)} {i}" for i in range(12)]
    rows = [(i, "\n".join(rnd.choices(lines, k=rnd.randint(0, 6)))) for i in range(60)]
    rows += [(None, lines[0]), (None, lines[1]), (7, lines[0]), (7, lines[0]), (70, lines[2]), (70, lines[2]), (3, None)]
    found = drop_common_lines(table(spark, rows), 6, 4, batches=batches)
    assert sorted((tuple(r) for r in found.collect()), key=str) == without_common(rows, 6, 4)
    assert drop_common_lines(table(spark, []), batches=batches).count() == 0


def test_runs_are_merged_and_leave_out_what_is_known(spark, tmp_path):
    runs = LineRuns(str(tmp_path / "runs"), enough=2)
    batch = lambda *rows: spark.createDataFrame([(i, line.encode()) for i, line in rows], "id long, line binary")
    runs.add(batch((9, "a"), (8, "a"), (8, "b")))
    runs.add(batch((7, "a"), (6, "b"), (6, "c")))
    assert [len(level) for level in runs.levels] == [0, 1]
    assert {(bytes(r.line), r.n_docs, r.last_id) for r in runs.levels[1][0].collect()} == {(b"a", 2, 9), (b"b", 2, 8), (b"c", 1, 6)}
    runs.add(batch((10, "a"), (5, "b")))
    assert {(bytes(r.line), r.last_id) for r in runs.common().collect()} == {(b"a", 10), (b"b", 8)}


def test_intervals_hold_the_true_products():
    rng = np.random.default_rng(1)
    for size in (1, 5, 64, 100):
        whole = np.concatenate([rng.integers(-300, 300, (40, size)), np.zeros((1, size), np.int64), np.full((2, size), 1 << 24)])
        rows = Coded(np.arange(43), np.zeros(43), whole, *encode(whole))
        low, high = intervals(rows, rows)
        exact = (whole @ whole.T).astype(float)
        assert (low <= exact).all() and (exact <= high).all()
    # Without codes, the bounds would be two products of lengths apart.
    assert (high - low)[:40, :40].mean() < np.outer(rows.lengths[:40, -3], rows.lengths[:40, -3]).mean()


def mined(rows, is_anchor):
    usable = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for i, label, v in usable:
        if is_anchor(i):
            scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, m) for j, m, w in usable if len(w) == len(v) and j != i)
            for p, j, _ in [s for s in scored if s[2] == label][:5]:
                fits = [(n, k) for n, k, m in scored if m != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
                found += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fits, 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] + rng.normal(size=12) * 0.7).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(300 + i, rows[i][1], rows[(i * 7) % 50][2]) for i in range(60)]  # equal vectors, so scores tie
    rows += [(400, None, 1), (410, [], 1), (420, [None] * 12, 1), (430, [float("inf")] * 12, 1), (440, rows[0][1], None), (450, [0.0] * 12, 1), (460, [1.0, 2.0], 1), (470, [1.0, 2.5], 1), (480, [1.0, 1.5], 2)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumns({"id": F.lit(1), "size": F.lit("x"), "anchor": F.lit(0)})
    found = hard_negatives(data.repartition(5), F.col("vec_id") % 10 == 0)
    want = mined(rows, lambda i: i % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == want and len(want) > 100
    assert hard_negatives(data, F.lit(False)).count() == 0
    assert hard_negatives(data.where("vec_id < 0"), F.lit(True)).count() == 0
