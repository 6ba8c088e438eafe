"""SQL expression builders that validate and parse text from source systems.

Each takes a column name or SQL expression. Spark's casts accept formats that are invalid for these
sources (``1e3``, ``2016-1``, time zone suffixes), so valid text must also match a regex. Malformed
text never raises an error.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class TextFormat:
    """A format whose trimmed text matches the ``shape`` regex and casts to ``data_type``."""

    shape: str
    data_type: str

    def readable(self, expr: str) -> str:
        """Return a SQL predicate for text that matches the pattern and casts to the type."""
        # Anchor with \z because $ would also accept a trailing newline.
        return rf"(trim({expr}) RLIKE r'\A{self.shape}\z' AND {self.value(expr)} IS NOT NULL)"

    def value(self, expr: str) -> str:
        """Return SQL that parses valid text. Amounts round to cents, half away from zero."""
        return f"try_cast(trim({expr}) AS {self.data_type})"


PERIOD = TextFormat(r"\d{4}-(?:0[1-9]|1[0-2])", "string")
TIME = TextFormat(
    r"\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?", "timestamp_ntz"
)
AMOUNT = TextFormat(r"-?\d+(?:\.\d+)?", "decimal(10,2)")
ID = TextFormat(r"\d+", "bigint")


def has_text(expr: str) -> str:
    """Return a SQL predicate for text that is non-empty after trimming; null for null input."""
    return f"(trim({expr}) != '')"


def is_blank(expr: str) -> str:
    """Return a SQL predicate for text that is null, empty or only spaces."""
    return f"({has_text(expr)} IS NOT TRUE)"


def normalize_key(expr: str) -> str:
    """Return SQL that normalizes a business key by trimming and uppercasing it."""
    return f"upper(trim({expr}))"
