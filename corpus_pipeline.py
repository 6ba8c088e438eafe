"""Pipeline that turns raw documents into shuffled training shards.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous stage and never modifies existing values; only
the last stage adds columns. Null ids, texts and sources and any extra columns pass through, and
empty input produces empty output.
"""

import argparse
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ringvault.llm.decontamination import drop_contaminated
from ringvault.llm.near_dedup import drop_near_duplicates
from ringvault.llm.queries import SHARDS, read_table, toxicity_model, training_mix
from ringvault.llm.sharding import shuffle_into_shards, write_shards
from ringvault.llm.toxicity import drop_toxic
from ringvault.session import build_session
from ringvault.storage.scratch import materialize_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the smallest id.

    Identical rows are reduced to one. Empty texts never count as near-duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its target."""
    return training_mix(docs).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique random (``shard``, ``slot``) pair to every row, including duplicates."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet in the shared folder.

    A stage's input and scratch tables are removed once its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for name, stage in STAGES:
            stage_output = materialize_result(partial(stage, spark, docs, sf_dir), name)
            cleanup_stack.close()
            docs = cleanup_stack.enter_context(stage_output)
        cleanup_stack.pop_all()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into training shards."
    )
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), args.corpus), args.output)


if __name__ == "__main__":
    main()
