import duckdb
import pytest
from pyspark.sql import functions as F

from ringvault.llm.exact_dedup import drop_exact_copies, exact_duplicate_groups, sha256
from ringvault.llm.queries import exact_duplicates
from ringvault.llm.sql import EXACT_DUPLICATE_GROUPS
from tests.compare import sort_rows, collect_rows
from tests.llm.corpus import documents, with_clashing_columns, write_corpus

LONG_TEXT = "word " * 400_000
ROWS = [
    (5, "a b"),
    (3, "a \t\n\x0b\x0c\r b"),
    (3, "a b"),
    (None, "a\nb"),
    (6, " a b"),
    (7, "a b"),
    (8, "A b"),
    (9, None),
    (10, ""),
    (11, " "),
    (None, "no id"),
    (12, LONG_TEXT + "x"),
    (13, LONG_TEXT + " x"),
    (14, LONG_TEXT + "y"),
]
EXPECTED_GROUPS = [
    (None, None, 1, True),
    (None, 3, 4, False),
    (3, 3, 4, True),
    (3, 3, 4, True),
    (5, 3, 4, False),
    *((n, n, 1, True) for n in (6, 7, 8)),
    (9, 9, 2, True),
    (10, 9, 2, False),
    (11, 11, 1, True),
    (12, 12, 2, True),
    (13, 12, 2, False),
    (14, 14, 1, True),
]


def always_colliding(content):
    return F.length(content) % 2


@pytest.mark.parametrize("digest", [sha256, always_colliding])
def test_groups_by_content_despite_hash_collisions(spark, digest):
    docs_df = with_clashing_columns(documents(spark, ROWS)).repartition(5)
    assert (
        collect_rows(
            exact_duplicate_groups(docs_df, salts=3, digest=digest).drop("digest")
        )
        == EXPECTED_GROUPS
    )


@pytest.mark.parametrize("digest", [sha256, always_colliding])
def test_deduplication_keeps_one_unchanged_row_per_group(spark, digest):
    docs_df = with_clashing_columns(documents(spark, ROWS * 2)).repartition(5)
    deduped_df = drop_exact_copies(docs_df, digest=digest)
    assert deduped_df.columns == docs_df.columns
    assert set(collect_rows(deduped_df)) <= set(collect_rows(docs_df))
    assert [doc_id for (doc_id,) in collect_rows(deduped_df, "doc_id")] == [
        None,
        3,
        6,
        7,
        8,
        9,
        11,
        12,
        14,
    ]


def test_handles_skewed_duplicate_group(spark):
    text = F.when(F.col("id") % 3 == 1, "hot").otherwise(F.col("id").cast("string"))
    docs_df = spark.range(0, 30_000, 1, 9).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    sizes_df = (
        exact_duplicate_groups(docs_df, salts=4).groupBy("group_size", "kept").count()
    )
    assert collect_rows(sizes_df) == [
        (1, True, 20_000),
        (10_000, False, 9_999),
        (10_000, True, 1),
    ]


def test_handles_empty_input(spark):
    assert exact_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_exact_copies(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, sample, tmp_path):
    for input_dir in (sample, write_corpus(tmp_path, documents=ROWS)):
        sql = f"WITH documents AS (FROM '{input_dir}/documents.parquet') {EXACT_DUPLICATE_GROUPS}"
        assert collect_rows(exact_duplicates(spark, input_dir)) == sort_rows(
            duckdb.sql(sql).fetchall()
        )
