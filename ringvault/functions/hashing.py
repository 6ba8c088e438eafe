"""Data Vault hash keys and hashdiffs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store hashes as binary rather than text: they do not compress and make up most of the vault.
HASH_TYPE = "binary"


def hash_of(*columns: str) -> Column:
    """Compute a null-safe 16-byte hash of the given columns.

    Each value is encoded as ``<length>:<text>`` and null as ``-``, so a delimiter inside a value
    cannot give two different rows the same encoding. The digest is SHA-256 truncated to 128 bits:
    the same size and about as fast as MD5, but resistant to crafted collisions.
    """
    cast_exprs = (f"cast({column} AS string)" for column in columns)
    encoded_exprs = (
        f"coalesce(string(octet_length({expr})) || ':' || {expr}, '-')"
        for expr in cast_exprs
    )
    return F.expr(
        f"substring(unhex(sha2(concat({', '.join(encoded_exprs)}), 256)), 1, 16)"
    )
