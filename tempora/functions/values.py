"""Value cleaning and arithmetic that keeps the feeds' missing-value rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Traffic exports write small values as this censored token.
CENSORED_TRAFFIC = "<5,000.00"
# Value given to a censored traffic cell.
CENSORED_TRAFFIC_VALUE = 2500.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so aggregates skip it, as missing values should."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def mean_of_present(*cols: Column | str) -> Column:
    """Mean of the non-null arguments; NULL when all are NULL."""
    cs = [_col(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cs[1:]), F.coalesce(cs[0], F.lit(0.0)))
    present = sum((c.isNotNull().cast("int") for c in cs[1:]), cs[0].isNotNull().cast("int"))
    return F.try_divide(total, present)


def per_hundred(x: Column | str, base: Column | str) -> Column:
    """x / base * 100; NULL when base is 0 or missing."""
    return F.try_divide(_col(x), _col(base)) * F.lit(100.0)


def number_text(text: Column | str) -> Column:
    """Number written with optional thousands commas; NULL when unreadable."""
    return F.regexp_replace(_col(text), ",", "").try_cast("double")


def traffic_value(text: Column | str) -> Column:
    """Traffic cell: the censored token counts as 2500, else the number."""
    text = _col(text)
    return F.when(text == F.lit(CENSORED_TRAFFIC), F.lit(CENSORED_TRAFFIC_VALUE)).otherwise(
        number_text(text)
    )


def distinct_with_null(c: Column | str) -> Column:
    """Aggregate: number of distinct values, NULL counted as one value."""
    c = _col(c)
    return F.count_distinct(c) + F.max(c.isNull().cast("int"))


def sum_or_zero(c: Column | str) -> Column:
    """Aggregate: sum of the non-null values, 0 when there are none."""
    c = _col(c)
    return F.coalesce(F.sum(c), F.lit(0))


def latest_non_null(value: Column | str, *order: Column | str) -> Column:
    """Aggregate: the non-null value with the greatest ``order``.

    Ties on the whole order go to the greatest value, so the result is
    deterministic.
    """
    value = _col(value)
    key = F.struct(*[_col(o) for o in order], value.alias("__v"))
    return F.max(F.when(value.isNotNull(), key)).getField("__v")


def earliest_non_null(value: Column | str, *order: Column | str) -> Column:
    """Aggregate: the non-null value with the smallest ``order``."""
    value = _col(value)
    key = F.struct(*[_col(o) for o in order], value.alias("__v"))
    return F.min(F.when(value.isNotNull(), key)).getField("__v")


def qualify(key: Column | str, suffix: Column | str, cond: Column) -> Column:
    """``key-suffix`` where ``cond`` holds (an empty suffix for NULL)."""
    key = _col(key)
    return F.when(cond, F.concat(key, F.lit("-"), F.coalesce(_col(suffix), F.lit("")))).otherwise(key)
