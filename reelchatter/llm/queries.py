"""Queries that run each corpus operator with its production settings on a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``) and ``embeddings`` (``vec_id``, ``embedding``), each stored as ``NAME.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length

from reelchatter.llm import (
    bit_sliced_search,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    sentence_pieces,
    sharding,
    token_counts,
)
from reelchatter.llm.columns import text_or_empty
from reelchatter.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Train a quality classifier on the labelled documents in ``data_dir``."""
    return quality_classifier.train(
        read(spark, data_dir), read(spark, data_dir, "labels")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return near_duplicates.find_duplicate_groups(read(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector by quantized inner product."""
    vectors = bit_sliced_search.quantize(read(spark, data_dir, "embeddings"))
    return bit_sliced_search.search(vectors, vectors.where(col("vec_id") % 50 == 0))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and slot in 24 shuffled shards of equal row count."""
    sharded = sharding.shuffle_into_shards(
        read(spark, data_dir).select("doc_id", "text"), from_files=True
    )
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, with counts of likely live ones and common examples."""
    return secret_scan.scan(read(spark, data_dir))


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in packed 1,024-token sequences."""
    chunks = packing.pack(read(spark, data_dir), token_counts.ByteBpe.load())
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition metrics and its quality rule results."""
    return quality_rules.assess_documents(read(spark, data_dir))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether the encoding round-trips."""
    return sentence_pieces.encode(
        read(spark, data_dir), sentence_pieces.PieceModel.load()
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag those over 512 tokens."""
    return token_counts.count_tokens(read(spark, data_dir), token_counts.ByteBpe.load())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained without the held-out labels."""
    return quality_classifier.score_documents(
        read(spark, data_dir), quality_model(spark, data_dir)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: known formats and identifiers detected from context."""
    return personal_data.scan(read(spark, data_dir))
