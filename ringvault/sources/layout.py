"""Schema validation for source files.

Parquet reads a missing column as null, and a newer null would overwrite a real value.
"""

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ringvault.operators.frames import union_all
from ringvault.sources.fields import Field
from ringvault.sources.source import Source

# (file type, declared type) pairs that the Parquet reader converts without loss.
LOSSLESS_READS = {("int", "bigint"), ("timestamp", "timestamp_ntz")}

# A sentinel for each type, outside the range of any real data.
_SENTINEL_VALUES = {
    "bigint": "-9223372036854775807L",
    "decimal(10,2)": "-99999999.99",
    "string": "'\U0010ffff'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:01'",
}


class SchemaMismatch(ValueError):
    """A source file is missing a declared column or stores it with an incompatible type."""


def resolve_column_names(
    spark: SparkSession, source: Source, path: str
) -> dict[Field, str]:
    """Validate a file (or one file in a directory) and map each field to its column name."""
    dtypes = dict(spark.read.parquet(path).dtypes)
    names = {
        field: next((name for name in field.raw_names if name in dtypes), field.name)
        for field in source.fields
    }
    mismatches = [
        f"{name} is {dtypes.get(name, 'absent')}, not {field.raw_type}"
        for field, name in names.items()
        if (dtypes.get(name), field.raw_type)
        not in {(field.raw_type,) * 2, *LOSSLESS_READS}
    ]
    if mismatches:
        raise SchemaMismatch(f"{path}: {'; '.join(mismatches)}")
    return names


def read_raw(spark: SparkSession, source: Source, paths: Sequence[str]) -> DataFrame:
    """Read the declared columns, assuming every file uses the first file's column names."""
    names = resolve_column_names(spark, source, paths[0])
    df = spark.read.schema(_build_schema_ddl(names)).parquet(*paths)
    return df.selectExpr(
        *(f"`{name}` AS {field.name}" for field, name in names.items())
    )


def validate_file_schemas(spark: SparkSession, source: Source, path: str) -> None:
    """Raise if any non-empty file has an incompatible schema or inconsistent column names."""
    names = resolve_column_names(spark, source, path)
    try:
        for (file,) in _find_suspect_files(spark, names, path).collect():
            if resolve_column_names(spark, source, file) != names:
                raise SchemaMismatch(
                    f"{file}: columns are named otherwise than in the other files"
                )
    except Py4JJavaError as error:
        if "DATA_TYPE_MISMATCH" not in (
            message := str(error.java_exception.getMessage())
        ):
            raise
        raise SchemaMismatch(message) from error


def file_path_expr() -> str:
    """Return a SQL expression for a row's input file path, URL-decoded for use by a reader."""
    return "url_decode(replace(_metadata.file_path, '+', '%2B'))"


def _build_schema_ddl(names: Mapping[Field, str]) -> str:
    return ", ".join(f"`{name}` {field.raw_type}" for field, name in names.items())


def _find_suspect_files(
    spark: SparkSession, names: Mapping[Field, str], path: str
) -> DataFrame:
    """Find files that may be missing a column, using a distributed scan.

    Missing columns default to a sentinel value, which the scan filters on. Parquet statistics
    rule out the sentinel, so most files need only a footer read. Booleans have no sentinel, so
    they default to true, and a file is suspect if the column is true in every row.
    """
    defaults = {
        name: _SENTINEL_VALUES.get(field.raw_type, "true")
        for field, name in names.items()
    }
    schema = StructType(
        [
            StructField(
                column.name, column.dataType, metadata={"EXISTS_DEFAULT": value}
            )
            for column, value in zip(
                StructType.fromDDL(_build_schema_ddl(names)), defaults.values()
            )
        ]
    )
    df = (
        spark.read.schema(schema)
        .parquet(path)
        .withColumn("file", F.expr(file_path_expr()))
    )
    flags = [name for name, value in defaults.items() if value == "true"]
    predicates = (
        f"`{name}` = {value}" for name, value in defaults.items() if name not in flags
    )
    suspect_dfs = [df.filter(" OR ".join(predicates))] + [
        df.groupBy("file")
        .agg(F.expr(f"every({flag} IS TRUE) AS filled"))
        .filter("filled")
        for flag in flags
    ]
    return union_all(suspect_df.select("file") for suspect_df in suspect_dfs).distinct()
