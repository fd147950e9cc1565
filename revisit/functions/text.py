"""Strict integer parsing. Spark's built-in cast would also accept spaces and plus signs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of digits guaranteed not to overflow each integer type.
_SAFE_DIGITS = {"bigint": 18, "int": 9}


def integer_pattern(sql_type: str) -> str:
    """Return an unanchored regular expression for integers that safely fit ``sql_type``."""
    return f"-?[0-9]{{1,{_SAFE_DIGITS[sql_type]}}}"


def parse_integer(text: str, sql_type: str) -> Column:
    """Parse ``text`` as an integer of ``sql_type``, or null if invalid. Decimals are truncated: 6.0 and 6.5 give 6."""
    pattern = rf"^{integer_pattern(sql_type)}(\.[0-9]+)?\z"
    return F.expr(
        f"IF({text} RLIKE r'{pattern}', CAST(substring_index({text}, '.', 1) AS {sql_type}), NULL)"
    )


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
