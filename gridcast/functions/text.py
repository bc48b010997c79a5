"""Rendering of summary values as the original text outputs wrote them.

The original jobs printed every value as a Java ``double`` through
``Double.toString``: the shortest decimal digits that read back to the same
double, in plain notation for magnitudes in [0.001, 10^7) and in computerised
scientific notation (``1.2345678E7``) outside it.  The JVM here predates the
shortest-digit guarantee, so the digits come from Python's ``repr`` (also
shortest round-trip) inside an Arrow-batched pandas function.  It only runs
over aggregated summary rows, never over raw records.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def java_double_string(value: float | None) -> str | None:
    """``Double.toString`` of a float, with shortest round-trip digits."""
    if value is None or (isinstance(value, float) and value != value):
        return None if value is None else "NaN"
    value = float(value)
    if value in (float("inf"), float("-inf")):
        return "Infinity" if value > 0 else "-Infinity"
    sign = "-" if str(value).startswith("-") else ""
    magnitude = abs(value)
    if magnitude == 0.0:
        return sign + "0.0"
    _, raw_digits, exponent = Decimal(repr(magnitude)).as_tuple()
    # scientific exponent of the leading digit, then the significant digits
    sci = len(raw_digits) - 1 + exponent
    digits = "".join(str(d) for d in raw_digits).rstrip("0") or "0"
    if 1e-3 <= magnitude < 1e7:
        if sci >= 0:
            whole = digits[: sci + 1].ljust(sci + 1, "0")
            frac = digits[sci + 1:] or "0"
        else:
            whole = "0"
            frac = "0" * (-sci - 1) + digits
        return f"{sign}{whole}.{frac}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{sci}"


@F.pandas_udf(StringType())
def _java_double_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else java_double_string(float(v)))


def java_double(col: Column | str) -> Column:
    """Column form of :func:`java_double_string` (null stays null)."""
    from pyspark.sql import SparkSession
    from gridcast.session import ship_package
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    col = F.col(col) if isinstance(col, str) else col
    return _java_double_udf(col.cast("double"))


def csv_field(col: Column | str) -> Column:
    """Quote a text field for CSV when it holds a comma, quote or line break."""
    col = F.col(col) if isinstance(col, str) else col
    needs = col.rlike('[,"\\r\\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(col)
