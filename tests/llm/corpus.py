"""Helpers for generating synthetic text and small corpus tables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ß".split()
INSULTS = ["blarg", "snorkwit", "grumph"]
SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row key size count content digest salt keep_id kept text_key member node label words item "
    "spans literals candidates Score predicted toxic copies tier target threshold sender position "
    "to cell SHARD slot segment pieces odd.name"
).split()


def random_words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(seed, num_words=60):
    """Generate random text split into eight-word sentences."""
    words = random_words(seed, num_words)
    return " ".join(" ".join(words[i : i + 8]) + "." for i in range(0, num_words, 8))


def replace_words(text, *positions, mark="x"):
    """Replace each word at ``positions`` with ``mark`` followed by its index."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def documents(spark, rows):
    return table(spark, "documents", rows)


def with_clashing_columns(df):
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def write_corpus(output_dir: Path, **tables) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
