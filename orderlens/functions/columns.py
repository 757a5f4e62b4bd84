"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def net_amount(price="unit_price", qty="quantity", disc="discount") -> Column:
    """price x quantity x (1 - discount): the exact decimal product, then double arithmetic.

    The discount is stored in single precision and is widened, not re-rounded.
    """
    return (_c(price) * _c(qty)).cast("double") * (F.lit(1.0) - _c(disc).cast("double"))


def gross_amount(price="unit_price", qty="quantity") -> Column:
    """price x quantity as an exact decimal (sum it as a decimal, cast to double last)."""
    return _c(price) * _c(qty)


def discount_amount(price="unit_price", qty="quantity", disc="discount") -> Column:
    """price x quantity x discount."""
    return (_c(price) * _c(qty)).cast("double") * _c(disc).cast("double")


def weekday_monday0(d) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_c(d))


def date_part_columns(d, prefix: str) -> dict[str, Column]:
    """Year, month, day, weekday (Monday = 0) and quarter of a date column."""
    d = _c(d)
    return {
        f"{prefix}_year": F.year(d),
        f"{prefix}_month": F.month(d),
        f"{prefix}_day": F.dayofmonth(d),
        f"{prefix}_dayofweek": weekday_monday0(d),
        f"{prefix}_quarter": F.quarter(d),
    }


def split_hash(id_text, seed: int = 42) -> Column:
    """The seeded split hash: first 15 hex digits of md5('seed:' || id) as an integer.

    It depends only on the row's own id, so the split does not change with row order,
    partitioning or other rows.
    """
    text = F.concat(F.lit(f"{seed}:"), _c(id_text).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def is_test(id_text, share_percent: int = 20, seed: int = 42) -> Column:
    """True for the test rows of the standard split (hash mod 100 below the share)."""
    return is_test_hash(split_hash(id_text, seed), share_percent)


def is_test_hash(h, share_percent: int = 20) -> Column:
    """`is_test` for rows whose split hash is known."""
    return (_c(h) % 100) < share_percent


def sigmoid(z) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(z)))


def exam_weighted_score(mid="mid_score", final="final_score") -> Column:
    """0.4 mid + 0.6 final, computed exactly as (4 mid + 6 final) / 10."""
    return (F.lit(4) * _c(mid) + F.lit(6) * _c(final)).cast("double") / F.lit(10.0)


def exam_probability(mid="mid_score", final="final_score") -> Column:
    """A fixed exam-based hiring score: logistic of (weighted score - 50) / 10."""
    return sigmoid((exam_weighted_score(mid, final) - F.lit(50.0)) / F.lit(10.0))


def safe_ratio(num, den) -> Column:
    """num / den, null where the result would be infinite, NaN or a division by zero."""
    num, den = _c(num).cast("double"), _c(den).cast("double")
    return F.when(den != 0, num / den)


def nan_to_null(c) -> Column:
    c = _c(c)
    return F.when(~F.isnan(c), c)


TWO_PI = 2.0 * math.pi


def month_on_circle(d) -> tuple[Column, Column]:
    """Sine and cosine of 2 pi month / 12."""
    m = F.month(_c(d)).cast("double")
    return F.sin(F.lit(TWO_PI) * m / 12.0), F.cos(F.lit(TWO_PI) * m / 12.0)


# Terms: maximal runs of Unicode letters, digits and underscore, at least two long.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def terms_of(text) -> Column:
    """Lower-cased (full Unicode mapping) terms of a text column as an array."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(TERM_PATTERN), 0)
