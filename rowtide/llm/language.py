"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  An n-gram of letters is
the product of its letters' vectors, each rotated by its place, and a text is
the sum of its n-grams.  A language's profile is the sum of its training
texts, and a text belongs to the language whose profile has the largest cosine
with it.  Random vectors of this size are almost orthogonal, so the cosine
compares n-gram statistics without storing a table of n-grams for a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.common import keyed_schema, slices

DIMENSIONS = 512
SYMBOLS = 32
SEED = 20_231
SHARPNESS = 25.0
UNKNOWN = "und"
LEAST_TEXTS = 20


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """The symbol of each UTF-16 unit: 1 to 26 for a-z, five classes for other letters, 0 for the rest."""
    table = np.zeros(65536, np.int64)
    for code in range(65536):
        if 0xD800 <= code < 0xDC00 or (not 0xDC00 <= code < 0xE000 and chr(code).isalpha()):
            table[code] = code - 96 if 97 <= code <= 122 else 27 + code % 5
    return table


@lru_cache(maxsize=1)
def trigram_vectors() -> np.ndarray:
    """The bound vector of every trigram of symbols."""
    letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None]).reshape(-1, DIMENSIONS)


def has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text)


def text_vector(text: str) -> np.ndarray:
    """The sum of the vectors of all trigrams in ``text``, scaled to length 1."""
    units = np.frombuffer((" " + text.lower() + " ").encode("utf-16-le", "replace"), np.uint16)
    s = symbol_table()[units]
    ids = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]
    counts = np.bincount(ids, minlength=SYMBOLS**3)
    counts[0] = 0
    seen = np.flatnonzero(counts)
    total = counts[seen].astype(np.float32) @ trigram_vectors()[seen]
    return total / max(float(np.linalg.norm(total)), 1e-9)


@dataclass(frozen=True)
class Profiles:
    """One unit vector for each language, and the part that all languages share."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    shared: np.ndarray

    def cosines(self, text: str) -> np.ndarray:
        own = text_vector(text) - self.shared
        return self.vectors @ own / max(float(np.linalg.norm(own)), 1e-9)


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Profiles from all labelled texts; rows without label or text teach nothing.

    Only one sum for each language and coordinate reaches the driver.  Without
    any labelled text there are no languages, and every text is unknown.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(lang_col, text_col)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if has_letter(text):
                    sums[lang] = sums.get(lang, 0) + text_vector(text).astype(np.float64)
        vectors = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), vectors], names=["lang", "vector"])

    parts = rows.mapInArrow(bundle, "lang string, vector array<double>")
    sums: dict[str, np.ndarray] = {}
    for lang, place, value in (
        parts.select("lang", F.posexplode("vector").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value")).collect()
    ):
        sums.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    languages = tuple(sorted(sums))
    units = np.array([sums[x] / np.linalg.norm(sums[x]) for x in languages]).reshape(len(languages), DIMENSIONS)
    shared = units.mean(axis=0) if len(languages) > 1 else np.zeros(DIMENSIONS)
    centred = units - shared
    centred /= np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-9)
    return Profiles(languages, centred.astype(np.float32), shared.astype(np.float32))


def learn_limits(labelled: DataFrame, quantile: float = 0.01, text_col: str = "text", lang_col: str = "lang") -> dict[str, float]:
    """The likeness that all but a ``quantile`` of a language's texts reach, for each language.

    It is measured on one half of all labelled texts with profiles of the other
    half.  A language with fewer than ``LEAST_TEXTS`` texts there has no limit.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    half = F.pmod(F.xxhash64(F.lit(29), text_col), F.lit(2))
    profiles = learn_profiles(rows.where(half == 0), text_col, lang_col)
    found = identify_languages(rows.where(half == 1), profiles, lang_col, text_col).where(F.col(lang_col) == F.col("lang_pred"))
    limits = found.groupBy("lang_pred").agg(F.percentile_approx("likeness", quantile), F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS)
    return {lang: limit for lang, limit, _ in limits.collect()}


def identify_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, lang_pred, score, likeness)``, one for each row of ``docs``.

    ``score`` is the predicted language's share (0 to 1) among all languages,
    ``likeness`` its cosine (-1 to 1).  Null texts and texts without a letter
    are ``und`` with score 0.  Whole texts are read; other columns are left out.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs, scores, cosines = [], [], []
            for text in batch.column(1).to_pylist():
                if not profiles.languages or not text or not has_letter(text):
                    langs.append(UNKNOWN), scores.append(0.0), cosines.append(0.0)
                    continue
                cos = profiles.cosines(text)
                best = int(cos.argmax())
                share = 1 / np.exp(SHARPNESS * (cos - cos[best])).sum()
                langs.append(profiles.languages[best]), scores.append(float(share)), cosines.append(float(cos[best]))
            columns = [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(cosines, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "lang_pred", "score", "likeness"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(identify, keyed_schema(rows, "lang_pred string, score double, likeness double"))
