"""Ready-to-run corpus jobs: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    decontaminate,
    language,
    lexical_search,
    mixing,
    near_duplicates,
    quality,
    recompression,
    repeated_text,
    token_files,
    toxicity,
    warc,
)
from tillstar.scratch import Scratch

#: Closes every document in token files.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain test items, with the item and how much of it."""
    return decontaminate.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def _held_out(parts: int, part: int) -> Column:
    """Documents kept from training, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = _table(spark, folder, "documents")
    held_out = _held_out(4, 2)
    guess = language.train(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), guess.alias("guess")).select("doc_id", "held_out", "guess.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labels."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _held_out(5, 0)
    # Few labels are picked before they meet the texts, so texts need not be shuffled.
    usable = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    some = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(toxicity.TRAINING_ROWS)
    labelled = documents.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    score = toxicity.train(labelled)
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as web archives and describe the records read back."""
    out = f"{Scratch(spark, 'warc').folder}/archive"
    warc.write(_table(spark, folder, "pages"), out)
    return warc.read(spark, out)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    rows = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix(rows, Scratch(spark, "mix")).select("doc_id", "size", "source_size", "target", "taken")


def token_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files and describe them as read back."""
    out = f"{Scratch(spark, 'tokens').folder}/dataset"
    token_files.write(_table(spark, folder, "documents"), out, word_tokenizer(), END_ID)
    return token_files.read(spark, out)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    rows = _table(spark, folder, "documents").select(F.col("doc_id").alias("document"), "text", "lang", "source")
    return quality.judge(rows, Scratch(spark, "quality")).withColumnRenamed("document", "doc_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it stays."""
    rows = _table(spark, folder, "documents").select(F.struct("doc_id", "text").alias("document"))
    grouped = near_duplicates.group(rows, Scratch(spark, "near-duplicates"))
    return grouped.select("document.doc_id", "n_shingles", "component_id", "kept")


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the text of earlier ones."""
    kept = repeated_text.without_repeats(_table(spark, folder, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def text_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of earlier ones."""
    kept = recompression.without_repeats(_table(spark, folder, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their words."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
