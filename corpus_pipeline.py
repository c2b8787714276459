"""From raw documents to token files, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import decontaminate, mixing, near_duplicates, quality, token_files
from tillstar.llm.jobs import END_ID, word_tokenizer
from tillstar.scratch import Scratch


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, Scratch(spark, "quality"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs, Scratch(spark, "near-duplicates"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.keep_clean(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed(docs, Scratch(spark, "mix"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    folder = f"{Scratch(spark, 'tokens').folder}/dataset"
    token_files.write(docs, folder, word_tokenizer(), END_ID)
    return token_files.read(spark, folder)


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table, each written before the next.

    What a stage returned is deleted once the next stage is written.
    """
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
