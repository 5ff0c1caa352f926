"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept, as a table of the
same columns, and its result is written as Parquet before the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.bpe import encode_texts
from rowtide.llm.common import cut_lineage, join_checked, read_table, take_short_batches
from rowtide.llm.language import UNKNOWN, identify_languages, learn_limits, learn_profiles
from rowtide.llm.ngram_join import near_duplicate_groups
from rowtide.llm.packing import cut_pieces, pack_pieces
from rowtide.llm.repeats import remove_repeats
from rowtide.llm.toxicity import learn_toxicity, score_toxicity
from rowtide.session import scratch_dir

SEQUENCE_TOKENS = 2048
PASSAGE_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    take_short_batches(spark)
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs.select(F.struct("*").alias("document"), "text"), model, "document")
    return scored.where("score < 0.5").select("document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without letters and those that resemble none of the languages in the table.

    A document must be as much like its language as 99 of 100 labelled texts.
    If the table names no language, all documents with letters stay.
    """
    take_short_batches(spark)
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    limits = learn_limits(docs)
    found = identify_languages(docs.select(F.struct("*").alias("document"), "text"), profiles, "document")
    limit = F.lit(0.0)
    for lang, least in limits.items():
        limit = F.when(F.col("lang_pred") == lang, least).otherwise(limit)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("likeness") >= limit)).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates (five words, similarity 0.8): that with the smallest id.

    Ids may repeat or be null, so rows are told apart by id and text; null ids
    come last.  Of rows with the same id and text any one is kept.
    """
    take_short_batches(spark)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn("row_key", key)
    groups = near_duplicate_groups(keyed, id_col="row_key").where("n_shingles > 0")
    rows = groups.groupBy("row_key").agg(F.first("component_id").alias("kept"), F.count("*").alias("n"))
    rows = cut_lineage(rows.where("kept <> row_key or n > 1").select("row_key", (F.col("kept") == F.col("row_key")).alias("repeated")))
    left = join_checked(keyed, rows, ["row_key"], "left_anti")
    repeated = rows.where("repeated").select("row_key")
    if not repeated.isEmpty():
        left = left.unionByName(join_checked(keyed, repeated, ["row_key"], "left_semi").dropDuplicates(["row_key"]))
    return left.drop("row_key")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or of 400 bytes or more, that occur more than once.

    A character that is cut in two goes as well.
    """
    take_short_batches(spark)
    others = F.struct(*(F.col(c) for c in docs.columns if c not in ("text", "n_chars")))
    cut = remove_repeats(docs.select(others.alias("document"), "text"), id_col="document", words=PASSAGE_WORDS)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    cut = cut.select("document.*", text.alias("text"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document, as tokens, in training sequences of 2048 tokens."""
    take_short_batches(spark)
    pieces = cut_pieces(encode_texts(docs), SEQUENCE_TOKENS)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
