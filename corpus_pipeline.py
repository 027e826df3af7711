"""Preprocess raw documents into packed training sequences.

Cheap filters run first, so near-duplicate detection processes fewer, cleaner documents. PII is
masked before tokenization. Every stage is materialized to shared storage, so losing an executor
requires recomputing at most part of one stage.

Every stage returns an empty result for empty input. All stages except the last preserve their input
columns, regardless of name. Duplicate rows are processed identically until near-duplicate removal,
which keeps only the first row of each cluster.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelchatter.llm import (
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    queries,
    sharding,
)
from reelchatter.llm.token_counts import ByteBpe
from reelchatter.scratch import discarding_steps, materialize_with_cleanup
from reelchatter.session import build_session


def keep_high_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. If there are no usable labels, all documents are kept.
    """
    return quality_classifier.filter_by_quality(
        docs, queries.quality_model(spark, sf_dir)
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop null, short, repetitive or heavily stripped text."""
    return quality_rules.clean_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate identical rows."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. Keeps all rows, even with null text."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows into chunks of 1,024-token sequences. Null text yields a single end token."""
    return packing.pack(docs, ByteBpe.load())


STAGES = [
    ("quality_classifier", keep_high_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no chunks."""
    docs = queries.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the padded sequences as shuffled shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument("--shards", type=int, default=24)
    options = parser.parse_args(arguments)
    spark = build_session()
    with discarding_steps(spark):
        sequences = packing.sequences(run(spark, options.data_dir))
        shards = sharding.shuffle_into_shards(sequences, options.shards)
        sharding.write_shards(shards, options.output)


if __name__ == "__main__":
    main()
