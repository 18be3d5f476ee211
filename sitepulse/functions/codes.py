"""Vessel type codes: the provider sends a numeric ship-type code as text; jobs group it into categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitepulse.functions.numeric import decimal_number

# Ship-type code ranges per category, inclusive, applied to the code truncated toward zero.
# "standard" is the table of the daily counting job; "broad" is the table of the per-file profile.
CODE_TABLES = {
    "standard": [
        ("cargo", 70, 79),
        ("tanker", 80, 89),
        ("passenger", 60, 69),
        ("fishing", 30, 30),
        ("tug", 31, 32),
        ("tug", 52, 52),
    ],
    "broad": [
        ("cargo", 70, 79),
        ("tanker", 80, 89),
        ("passenger", 60, 69),
        ("fishing", 30, 37),
        ("tug", 50, 59),
    ],
}

CATEGORIES = ["cargo", "tanker", "passenger", "fishing", "tug"]


def code_number(code: Column | str) -> Column:
    """The code read as a decimal number after trimming; NULL when empty or not numeric."""
    c = F.col(code) if isinstance(code, str) else code
    return decimal_number(F.trim(c))


def vessel_category(code: Column | str, table: str = "standard") -> Column:
    """Category of a raw code: a listed range, ``other`` for any other number, ``unknown`` otherwise.

    Truncation toward zero puts code d in [lo, hi] exactly when lo <= d < hi + 1 for the non-negative ranges
    used here, so the comparison runs on the double and never overflows an integer cast.
    """
    d = code_number(code)
    expr = F.when(d.isNull(), F.lit("unknown"))
    for name, lo, hi in CODE_TABLES[table]:
        expr = expr.when((d >= lo) & (d < hi + 1), F.lit(name))
    return expr.otherwise(F.lit("other"))
