"""Pipeline that turns raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage reads the output of the previous one. All stages except the last return input rows unchanged, including
any extra columns. See each operator's docstring for how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellstrata.llm import queries
from wellstrata.llm.exact_duplicates import drop_exact_duplicates
from wellstrata.llm.mixing import apply_mix
from wellstrata.llm.near_duplicates import drop_near_duplicates
from wellstrata.llm.toxicity import drop_toxic
from wellstrata.sources.scratch import IterationCheckpointer, frees_stages


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice produces two identical rows."""
    return apply_mix(docs, queries.build_mixing_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a training sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


@frees_stages
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to the shared directory."""
    docs = queries.read_input(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer("corpus")
    for _, stage in STAGES:
        docs, _ = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
