"""Corpus jobs over a folder of Parquet tables, each ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.bpe import decode_ids, encode_texts
from rowtide.llm.common import read_table
from rowtide.llm.fingerprints import compare_fingerprints, with_next_text
from rowtide.llm.infill import fill_in_middle, restore_middle
from rowtide.llm.language import identify_languages, learn_profiles
from rowtide.llm.lines import drop_common_lines
from rowtide.llm.lm_scores import score_texts
from rowtide.llm.ngram_join import near_duplicate_groups
from rowtide.llm.packing import cut_pieces, pack_pieces
from rowtide.llm.pivots import vector_components
from rowtide.llm.repeats import remove_repeats
from rowtide.llm.toxicity import learn_toxicity, score_toxicity

SEQUENCE_TOKENS = 2048
PASSAGE_WORDS = 51


def fold_of(key: str, folds: int) -> Column:
    """A fold number from 0 that depends on the key alone."""
    return F.crc32(F.col(key).cast("string")) % folds


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents")))
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document, each followed by id 0, into sequences of 2048 tokens."""
    pieces = cut_pieces(encode_texts(read_table(spark, tables_dir, "documents")), SEQUENCE_TOKENS)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with profiles learned from two of three folds."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = learn_profiles(docs.where(fold_of("doc_id", 3) != 1))
    return identify_languages(docs, profiles).select(
        "doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "likeness"
    )


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a lexicon learned from four of five folds of the labels."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = learn_toxicity(docs, labels.where(fold_of("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and compare it with an edited version and with the next document.

    The edited version ends with the beginning of the next document, in
    descending order of ids, instead of the document's own last half.
    """
    texts = with_next_text(read_table(spark, tables_dir, "documents"))
    text, following = (F.coalesce(c, F.lit("")) for c in ("text", "next_text"))
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    texts = texts.select("doc_id", text.alias("text"), following.alias("next"))
    texts = texts.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - half), F.substring("next", F.lit(1), half)))
    id_and_size = F.struct("doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    compared = compare_fingerprints(texts.withColumn("document", id_and_size), "document", "text", ["edited", "next"])
    return compared.select("document.*", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.9; one vector of each component is kept."""
    linked = vector_components(read_table(spark, tables_dir, "embeddings"), 0.9)
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word n-grams have at least 90% of their union in common."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 400 bytes or more that occurs more than once; sizes and digests of what is left.

    Shorter passages stay.  ``has_repeats`` is 1 for documents with a repeated
    passage of 400 bytes or more, or of over 50 words however short these are.
    """
    left = remove_repeats(read_table(spark, tables_dir, "documents"), 400, seek_words=PASSAGE_WORDS)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    removed = F.coalesce(removed, F.lit(0)).cast("long")
    return left.select(
        "doc_id",
        (F.length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size(F.coalesce("spans", F.array())).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.col("spans").isNotNull().cast("int").alias("has_repeats"),
    )


def score_document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language model scores of every document under the counts of all others; low means per word are unusual text."""
    scored = score_texts(read_table(spark, tables_dir, "documents"))
    return scored.withColumn("mean_log_score", F.col("log_score") / F.nullif("n_words", F.lit(0)))


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle text and back; digests of both."""
    digest = lambda c: F.sha2(F.col(c).cast("binary"), 256)
    made = fill_in_middle(read_table(spark, tables_dir, "documents")).withColumn("output_sha256", digest("output"))
    return restore_middle(made).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", digest("restored").alias("restored_sha256")
    )


def drop_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines of 40 characters or more that five documents or more share, but for one copy; digests of what is left."""
    left = drop_common_lines(read_table(spark, tables_dir, "documents"), least_chars=40, least_docs=5)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
