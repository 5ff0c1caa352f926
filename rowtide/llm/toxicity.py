"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, letters of other scripts that look Latin,
digits and signs written for letters, invisible characters.  An Aho-Corasick
automaton then finds all lexicon entries in one pass.  An entry is a word or
the beginning of words; its weight says how much likelier it is in toxic
texts.  Hits inside an exception phrase do not count: pairs of words that
harmless texts hold often and toxic ones never.  The score follows from
the sum of weights and from that sum for the length of the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.common import bounded_sample, cut_lineage, keyed_schema, slices

# Letters of Cyrillic and Greek that look like the Latin letter beside them.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁɡαεικνορτυχ", "abekmhopctyxijsdgaeikvoptux", strict=True))
# Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
FULL_WIDTH = {c + 0xFEE0: c for c in range(33, 127)}

TABLE = {ord(c): latin for c, latin in HOMOGLYPHS.items()} | {ord(c): None for c in INVISIBLE} | FULL_WIDTH
DISGUISED = re.compile(r"[0134578@$](?=[0134578@$]*[^\W\d_])")
NO_LETTERS = re.compile(r"[\W\d_]+")
SHORTEST, LONGEST = 4, 12
LEAST_TEXTS = 5
LEAST_WEIGHT = 1.5


def fold(text: str) -> str:
    """Words of ``text`` in plain letters, each between single spaces."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(TABLE).lower()
    text = DISGUISED.sub(lambda m: SUBSTITUTES[m[0]], text)
    return " " + NO_LETTERS.sub(" ", text).strip() + " "


def entries_of(folded: str) -> set[str]:
    """All possible lexicon entries in a folded text: its words and their beginnings."""
    found = set()
    for word in set(folded.split()):
        found.add(f" {word} ")
        found.update(" " + word[:k] for k in range(SHORTEST, min(len(word), LONGEST) + 1))
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted entries, phrases that excuse them, and the coefficients of the score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: tuple[float, ...]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            # Weight 0 marks an exception; a phrase that is also an entry stays an entry.
            if phrase not in self.weights:
                found.add_word(phrase, (len(phrase), 0.0))
        if len(found):
            found.make_automaton()
        return found

    def features(self, folded: str, automaton: ahocorasick.Automaton) -> np.ndarray:
        """A constant, the damped sum of weights, and the sum for the length of the text."""
        hits = list(automaton.iter(folded)) if len(automaton) else []
        excused = [(end - size, end) for end, (size, weight) in hits if not weight]
        best: dict[int, float] = {}  # the strongest entry at each word
        for end, (size, weight) in hits:
            start = end - size
            if weight and not any(a <= start and end <= b for a, b in excused):
                best[start] = max(best.get(start, 0.0), weight)
        total = sum(best.values())
        return np.array([1.0, math.log1p(total), math.log1p(100 * total / max(folded.count(" ") - 1, 1))])

    def phrases(self, folded: str, automaton: ahocorasick.Automaton) -> set[str]:
        """Each word with an entry, together with the word before it and with the one after it."""
        found = set()
        for end, _ in automaton.iter(folded) if len(automaton) else ():
            after = folded.index(" ", max(end, 1))
            start = folded.rindex(" ", 0, after)
            if start:
                found.add(folded[folded.rindex(" ", 0, start) : after + 1])
            if after + 1 < len(folded):
                found.add(folded[start : folded.index(" ", after + 1) + 1])
        return found

    def score(self, folded: str, automaton: ahocorasick.Automaton) -> float:
        z = float(self.features(folded, automaton) @ np.array(self.coefficients))
        return 1 / (1 + math.exp(-min(max(z, -30.0), 30.0)))


def choose_entries(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Weights of the entries that are much more frequent in toxic texts.

    A beginning is left out if a longer one occurs in as many toxic texts, so
    that an entry is as specific as what it was learned from.
    """
    weight = {}
    for entry, n in toxic.items():
        w = math.log((n + 0.1) / (n_toxic + 1)) - math.log((clean.get(entry, 0) + 1) / (n_clean + 2))
        if n >= LEAST_TEXTS and w >= LEAST_WEIGHT and n > 2 * clean.get(entry, 0):
            weight[entry] = round(w, 3)
    covered = {e[:-1] for e in weight if toxic[e] >= toxic.get(e[:-1], 0)}
    return {e: w for e, w in weight.items() if e not in covered}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> tuple[float, ...]:
    """Coefficients of a logistic regression by Newton's method."""
    b = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b)), x.T @ (y - p) - ridge * b)
        b += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(b.tolist())


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, exceptions: Iterable[str] = (),
    key: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> ToxicityModel:
    """A model from about ``sample_rows`` labelled texts (label 1 is toxic, 0 is not, null is no label).

    Pairs of words around an entry that five or more harmless texts and no
    toxic text hold become exceptions; ``exceptions`` are further phrases in
    which entries are harmless.  Without toxic texts the lexicon is empty and
    every score is the share of toxic labels.
    """
    chosen = bounded_sample(labels.where(F.col(label_col).isNotNull()).select(key, label_col), key, sample_rows)
    # The sample is small by its parameter, so the texts stay where they are.
    sample = cut_lineage(docs.select(key, text_col).where(F.length(text_col) > 0).join(F.broadcast(chosen), key).select(text_col, label_col))

    def count(batches: Iterator[pa.RecordBatch], of: int, parts_of: Callable[[str], set[str]]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in slices(batches):
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bool(label) == of:
                    found.update(parts_of(fold(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["entry", "n"])

    def counted(of: int, finder: Callable[[], Callable[[str], set[str]]], least: int) -> dict[str, int]:
        parts = sample.mapInArrow(lambda batches: count(batches, of, finder()), "entry string, n long")
        return dict(parts.groupBy("entry").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect())

    sizes = dict(sample.groupBy((F.col(label_col) != 0).cast("int")).count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    toxic = counted(1, lambda: entries_of, LEAST_TEXTS)
    known = set(toxic)
    weights = choose_entries(toxic, counted(0, lambda: lambda t: entries_of(t) & known, 1), n_toxic, n_clean) if toxic else {}
    lexicon = ToxicityModel(weights, (), ())
    around = lambda: partial(lexicon.phrases, automaton=lexicon.automaton())
    harmless = set(counted(0, around, LEAST_TEXTS)) - set(counted(1, around, 1)) if weights else set()
    draft = ToxicityModel(weights, tuple(sorted(harmless | {fold(p) for p in exceptions})), ())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = draft.automaton()
        for batch in slices(batches):
            rows = [draft.features(fold(t), automaton).tolist() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1).cast(pa.int64())], names=["x", "y"])

    rows = sample.mapInArrow(measure, "x array<double>, y long").collect()
    if not rows:
        return ToxicityModel(weights, draft.exceptions, (-30.0, 0.0, 0.0))
    coefficients = fit_logistic(np.array([r.x for r in rows]), np.array([float(r.y != 0) for r in rows]))
    return ToxicityModel(weights, draft.exceptions, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, score)``, one for each row of ``docs``; higher is likelier toxic (0 to 1).

    Null and empty texts get the score of a text without any hit.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in slices(batches):
            scores = pa.array([model.score(fold(t or ""), automaton) for t in batch.column(1).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=[id_col, "score"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(score, keyed_schema(rows, "score double"))
