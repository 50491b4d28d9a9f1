"""From crawled documents to token ids: quality rules, deduplication, source mixing and encoding.

Each stage takes what the stage before it kept, as a table. All stages but the last return the columns
of ``documents``; the last returns the ids of every text in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rinklab.llm import byte_bpe, line_runs, mixing, near_duplicates, quality
from rinklab.llm.texts import stored
from rinklab.session import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text and boilerplate rules."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the line runs that earlier documents have."""
    return line_runs.remove_repeats(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80% alike."""
    return near_duplicates.keep_one_of_each(docs, shingle=5, percent=80)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.apply_mix(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text."""
    return byte_bpe.encode(docs, byte_bpe.load_ranks())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
