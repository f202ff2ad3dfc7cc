"""Numeric ``Column`` expressions: rounding, text forms and key-hash draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, scale: int = 5) -> Column:
    """Round to ``scale`` decimals, halves to even on the scaled value (NumPy/pandas ``round``)."""
    factor = float(10**scale)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def plain_number_text(c) -> Column:
    """Text of a number without exponent, in the shortest form that reads back.

    Integers print without a decimal point.  Doubles print as Java's shortest
    round-trip digits; when that text uses an exponent it is re-expanded via
    an exact decimal, trailing zeros trimmed but one decimal kept (``150.0``).
    NULL stays NULL.
    """
    c = _col(c)
    as_text = c.cast("string")
    expanded = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"(\.\d*?[1-9])0+$", "$1"), r"\.0+$", ".0"
    )
    return F.when(as_text.contains("E") & (F.abs(c) < F.lit(1e20)), expanded).otherwise(as_text)


def key_draw(key, seed: int | str) -> Column:
    """A uniform draw in [0, 1) that depends only on ``key`` and ``seed``.

    The first 32 bits of ``md5(seed ':' key)``; unlike ``rand(seed)`` it does
    not depend on partitioning, row order or the other rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def key_draw_sql(key_sql: str, seed: int | str) -> str:
    """The same draw as :func:`key_draw`, as DuckDB SQL."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


def uniform_int(key, seed: int | str, lo: int, hi: int) -> Column:
    """An integer in [lo, hi) drawn from ``key`` and ``seed``."""
    return (F.lit(lo) + F.floor(key_draw(key, seed) * F.lit(hi - lo))).cast("int")


def slash_date_text(year, month, day) -> Column:
    """Unpadded 'y/m/d' text of a date's parts."""
    return F.concat_ws("/", _col(year).cast("string"), _col(month).cast("string"), _col(day).cast("string"))


def parse_slash_date(text) -> Column:
    """Date from unpadded 'y/m/d' text (single-digit month and day accepted); NULL if invalid."""
    return F.try_to_date(_col(text), "yyyy/M/d")


def exact_sum(c) -> Column:
    """Sum of a column as a double, added exactly as decimals where these hold every value.

    Unlike a floating-point sum the result then does not depend on the order rows
    are added in, so it is the same on any partitioning.  If a value has more than
    18 decimals, is NaN or infinite, or the total is too large for a decimal, the
    floating-point sum is returned, so no digits are cut off.
    """
    value = _col(c).cast("double")
    exact = _col(c).try_cast("decimal(38,18)")
    held = F.every(F.coalesce(exact.cast("double") == value, value.isNull()))
    return F.coalesce(F.when(held, F.try_sum(exact)).cast("double"), F.sum(value))


def exact_mean(c) -> Column:
    """Mean of non-NULL values from :func:`exact_sum` (one final division); NULL when none."""
    n = F.count(_col(c))
    return F.when(n > 0, exact_sum(c) / n)


def exact_sum_sql(col: str) -> str:
    """DuckDB form of :func:`exact_sum`: a compensated floating-point sum."""
    return f"fsum(CAST({col} AS DOUBLE))"


def exact_mean_sql(col: str) -> str:
    """DuckDB form of :func:`exact_mean`."""
    return f"CASE WHEN count({col}) > 0 THEN {exact_sum_sql(col)} / count({col}) END"
