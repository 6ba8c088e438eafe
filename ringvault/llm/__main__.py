"""Run one operator on a corpus directory: ``python -m ringvault.llm JOB CORPUS OUTPUT``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ringvault.llm import queries
from ringvault.llm.exact_dedup import drop_exact_copies
from ringvault.llm.near_dedup import drop_near_duplicates
from ringvault.llm.pii import redact_personal_data
from ringvault.llm.secret_scan import redact_secrets
from ringvault.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

_REPORTS = (
    queries.toxicity_scores,
    queries.personal_data,
    queries.secret_findings,
    queries.exact_duplicates,
    queries.formatted_conversations,
    queries.quality_sample,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.shard_assignments,
    queries.source_mix,
)
_REWRITES = (
    redact_personal_data,
    redact_secrets,
    drop_exact_copies,
    drop_near_duplicates,
)


def _make_document_job(transform: Callable[[DataFrame], DataFrame]) -> Job:
    return lambda spark, corpus_dir: transform(
        queries.read_table(spark, corpus_dir, "documents")
    )


JOBS: dict[str, Job] = {
    **{report.__name__: report for report in _REPORTS},
    **{transform.__name__: _make_document_job(transform) for transform in _REWRITES},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ringvault.llm", description="Prepare a text corpus."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "corpus", help="folder that holds each table as <table>.parquet"
    )
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.job)
    JOBS[args.job](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
