"""Sort keys for ordering by ratios of counts without floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_BASE = 10**13
_NUM_CHUNKS = 4


def fraction_sort_key(numerator_col: str, *denominator_cols: str) -> Column:
    """Return an exact sort key for a count divided by the product of one or two larger counts.

    The key holds the first 52 decimal places of the quotient, computed by long division. Equal
    fractions tie, and unequal ones differ within that precision for any counts below 3e12. With
    doubles, distinct fractions start to collide at counts of around 200,000.
    """
    divisor = " * ".join(
        f"CAST(`{name}` AS DECIMAL(18, 0))" for name in denominator_cols
    )
    remainder = f"`{numerator_col}`"
    chunks = []
    for _ in range(_NUM_CHUNKS):
        dividend = f"CAST({remainder} AS DECIMAL(25, 0)) * {_CHUNK_BASE}"
        chunks.append(f"({dividend}) DIV ({divisor})")
        remainder = f"({dividend}) % ({divisor})"
    return F.expr(f"array({', '.join(chunks)})")
