"""Byte-pair encoding and decoding of whole texts through distinct-word tables.

Each task splits its texts into words, encodes every distinct word once, and
joins the ids back by position; the words a worker has seen stay in a table of
bounded size for its later texts.  Decoding joins ids to the pieces of the
vocabulary.  No row moves between tasks, so neither a hot word nor a very long
text gathers anywhere.

The ids equal those that the ``tokenizers`` library gives for the same file
without added special tokens: special tokens written in a text get their own id.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from rowtide.llm.common import keyed_schema, slices

# The split pattern of byte-level BPE vocabularies.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_WORDS = 200_000
MAX_WORD_CHARS = 64


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTable(dict):
    """Ids, as little-endian 32-bit integers, of the text pieces that follow a space."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= MAX_WORD_CHARS:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = ids
        return ids


class BpeCodec:
    """Encoder and decoder for one byte-level vocabulary file of the ``tokenizers`` library."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        byte_of = byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(byte_of[c] for c in piece): i
            for piece, i in spec["model"]["vocab"].items()
            if piece not in self.special
        }
        self.core = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = {i: piece for piece, i in ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        self.words = WordTable(self._encode_piece)
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _encode_piece(self, piece: str) -> bytes:
        return np.array(self.core.encode_ordinary(piece), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.split_special and any(s in text for s in self.special):
            return b"".join(
                np.array([self.special[part]], "<u4").tobytes() if part in self.special else self._encode_plain(part)
                for part in self.split_special.split(text)
            )
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        # A single space after a visible character always begins a new word,
        # so the text can be cut there; runs of white space stay in one piece.
        if re.search(r"\s ", text):
            parts = re.findall(r"\s*\S+|\s+", text)
            return b"".join(
                self.words[p[1:]] if p[0] == " " and not p[1:2].isspace() else self._encode_piece(p) for p in parts
            )
        head, *rest = text.split(" ")
        return b"".join([self._encode_piece(head), *map(self.words.__getitem__, rest)])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(spec: str) -> BpeCodec:
    return BpeCodec(spec)


def _shipped(df: DataFrame, tokenizer: str | None):
    """The vocabulary file, read once and sent to the executors (a few megabytes)."""
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, ids)`` with the packed ids of each whole text, one for each row of ``docs``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, the form in
    which token files are stored.  Null and empty texts give no ids; null keys
    and repeated rows are kept; other columns are left out.
    """
    spec = _shipped(docs, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(spec.value)
        for batch in slices(batches):
            ids = pa.array([bpe.encode(t or "") for t in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=[id_col, "ids"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(encode, keyed_schema(rows, "ids binary"))


def decode_ids(encoded: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Rows ``(id_col, ids, decoded)``: the text of each row's packed ids, special tokens included.

    Null ids give an empty text.  An id outside the vocabulary is an error.
    """
    spec = _shipped(encoded, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(spec.value)
        for batch in slices(batches):
            texts = pa.array([bpe.decode(ids or b"") for ids in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=[id_col, "ids", "decoded"])

    rows = encoded.select(id_col, ids_col)
    return rows.mapInArrow(decode, keyed_schema(rows, "ids binary, decoded string"))
