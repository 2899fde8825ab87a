"""Queries that run each operator with its production parameters on a full table from an input folder.

The folder contains `documents.parquet` (doc_id, text, source), `labels.parquet` (doc_id, toxic), `pages.parquet`
(page_id, url, html) and `embeddings.parquet` (vec_id, embedding). Large output values are reported as checksums.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, encode, length, lit, lower, sha1

from wellstrata.llm.documents import select_with_doc_id, text_or_empty
from wellstrata.llm.exact_duplicates import find_exact_duplicates
from wellstrata.llm.main_text import extract_main_text
from wellstrata.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from wellstrata.llm.near_duplicates import near_duplicates
from wellstrata.llm.packing import pack_pieces, tokenize_into_pieces
from wellstrata.llm.permutation_index import build_index
from wellstrata.llm.sharding import assign_shards
from wellstrata.llm.token_files import read_token_files, write_token_files
from wellstrata.llm.tokenizing import get_tokenizer_path
from wellstrata.llm.toxicity import ToxicityModel, train_toxicity
from wellstrata.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from wellstrata.sources import storage
from wellstrata.sources.scratch import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
TOXICITY_THRESHOLD = 0.5
# Fixed because pages have no capture timestamp and jobs never read the system clock.
CAPTURED_AT = datetime(2026, 7, 1)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, similarity 0.75) and whether it is kept."""
    groups = near_duplicates(read_input(spark, data_dir, "documents"))
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of 20% of the documents for evaluation."""
    docs = read_input(spark, data_dir, "documents")
    scored_df = select_with_doc_id(
        docs,
        held_out=_is_held_out(),
        score=train_toxicity_model(docs, data_dir).scorer(spark, text_or_empty()),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as ZIP-packaged WARC archives, read them back and return a summary of each record."""
    folder = resolve_output_folder(spark, output_dir, "web-archives")
    write_archives(read_input(spark, data_dir, "pages"), folder, CAPTURED_AT)
    records = read_records(read_index(spark, list_packages(spark, folder)))
    size = length("payload").cast("long")
    digest = sha1("payload")
    resolved_df = resolve_revisits(records, payload_bytes=size, payload_digest=digest)
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents, ordered by id, into 24 shards of similar byte size. Each id counts as 8 bytes."""
    text_bytes = encode(text_or_empty(), "UTF-8")
    sized_df = read_input(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(sized_df, 24, col("size"), ["doc_id"]).select(
        *sized_df.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed 4096-token training sequences."""
    return build_packing_plan(read_input(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    return find_exact_duplicates(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = build_mixing_plan(read_input(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read_input(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), neighbours=5
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_input(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as range-coded token files, read them back and return a summary of each document."""
    folder = resolve_output_folder(spark, output_dir, "token-files")
    write_token_files(
        read_input(spark, data_dir, "documents"),
        folder,
        get_tokenizer_path(TOKENIZER_FILE),
        end_id=2,
    )
    return _with_ids_checksum(read_token_files(spark, folder))


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(storage.join_path(data_dir, f"{table}.parquet"))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs` using the labels in `data_dir`, excluding the held-out set."""
    return train_toxicity(
        docs, read_input(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def build_mixing_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix targeting 150% of all words, with cyclic source weights 5, 2, 1 and at most two copies per document."""
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, (5, 2, 1)),
        word_count(),
        total_share=1.5,
        max_repeats=2,
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER_FILE), SEQUENCE_LENGTH, end_id=1
    )
    return pack_pieces(_with_ids_checksum(pieces), SEQUENCE_LENGTH)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _with_ids_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
