"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names. Any column may be null,
texts may be of any length, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm.decontamination import drop_contaminated
from wardlens.llm.jaccard import drop_near_duplicates
from wardlens.llm.mixing import apply_mix
from wardlens.llm.quality import drop_low_quality
from wardlens.llm.queries import DEFAULT_MIX
from wardlens.llm.rows import read_corpus_table
from wardlens.llm.sharding import assign_shards, build_directory
from wardlens.session import build_session
from wardlens.sources.scratch import scratch_scope, scratch_table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the weak-label classifier, including null and zero-word texts."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match source weights of 5, 2, 1, assigned in turn."""
    return apply_mix(docs, DEFAULT_MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column. Each shard is one partition, so it is written as one file."""
    return assign_shards(docs, build_directory(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet to ``<output_dir>/<stage>``, which must not already
    exist, and read back by the next stage. Without ``output_dir``, outputs go to a scratch
    directory that lasts until the application ends.
    """
    output_root = output_dir or scratch_table_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{output_root}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(
            f"{output_root}/{stage_name}"
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with the documents and benchmark tables"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    args = parser.parse_args()
    sharded_df = run(build_session("corpus pipeline"), args.data_dir, args.output_dir)
    print(f"{sharded_df.count()} rows in {args.output_dir}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
