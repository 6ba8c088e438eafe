"""Standard output formatting for query results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringvault.functions.hashing import HASH_TYPE


def result(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` in order, with hashes as hex and load dates as midnight timestamps."""
    dtypes = dict(df.dtypes)

    def format_column(name: str) -> Column:
        if dtypes[name] == HASH_TYPE:
            return F.hex(name)
        return (
            F.col(name).cast("timestamp_ntz")
            if name.endswith("load_date")
            else F.col(name)
        )

    return df.select([format_column(name).alias(name) for name in columns])
