"""Row-level feature expressions.

Each function returns ``Column`` expressions (or a dict of them for ``withColumns``). They are native
Catalyst expressions: no shuffle, no Python, so they run unchanged on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` mentions it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def missing_flags(cols: list[str], template: str = "is_missing_{c}") -> dict[str, Column]:
    """0/1 flag per column: 1 when the value is null. An empty string is a value."""
    return {template.format(c=c): F.col(c).isNull().cast("long") for c in cols}


def null_indicators(cols: list[str]) -> dict[str, Column]:
    """The same flag named ``{c}_is_null``."""
    return missing_flags(cols, "{c}_is_null")


def null_count(cols: list[str]) -> Column:
    """How many of ``cols`` are null in this row; works across mixed column types."""
    return sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long"))


def match_flag(a: str, b: str) -> Column:
    """1 when both values are present and equal as stored; two nulls give 0."""
    return F.coalesce(F.col(a) == F.col(b), F.lit(False)).cast("long")


def both_present(a: str, b: str) -> Column:
    return (F.col(a).isNotNull() & F.col(b).isNotNull()).cast("long")


def domain_suffix(col: str) -> Column:
    """Text after the last '.', the whole text when there is none; null stays null."""
    return F.substring_index(F.col(col), ".", -1)


def log_amount(col: str) -> Column:
    return F.log1p(F.col(col))


def amount_cents(col: str) -> Column:
    """Fractional part of the amount, in [0, 1) for every sign."""
    return F.pmod(F.col(col), F.lit(1.0))


def amount_features(col: str) -> dict[str, Column]:
    return {f"{col}_log1p": log_amount(col), f"{col}_cents": amount_cents(col)}


def entity_zscore(x: Column, mean: Column, std: Column) -> Column:
    """(x - mean) / std; an infinite, undefined or null result becomes 0."""
    z = F.try_divide(x - mean, std)
    finite = z.isNotNull() & ~F.isnan(z) & (F.abs(z) != F.lit(float("inf")))
    return F.when(finite, z).otherwise(F.lit(0.0))


def time_parts(t: str, prefix: str = "transaction") -> dict[str, Column]:
    """Day, hour of day and weekday relative to the time origin (not calendar days)."""
    day = F.floor(F.col(t) / F.lit(SECONDS_PER_DAY)).cast("long")
    hour = F.pmod(F.floor(F.col(t) / F.lit(SECONDS_PER_HOUR)), F.lit(24)).cast("long")
    return {
        f"{prefix}_day": day,
        f"{prefix}_hour": hour,
        f"{prefix}_weekday": F.pmod(day, F.lit(7)).cast("long"),
    }


def key_part(c: Column, kind: str) -> Column:
    """Text of one composite-key part: integers as decimal text, floats with one decimal kept
    (``315.0``), a null part as ``nan``."""
    if kind == "integer":
        text = c.cast("long").cast("string")
    elif kind == "float":
        # Whole floats keep their ".0"; other values print like Python's repr for typical magnitudes.
        whole = F.when(c == F.floor(c), F.concat(F.floor(c).cast("long").cast("string"), F.lit(".0")))
        text = whole.otherwise(c.cast("string"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("nan"))


def composite_key(parts: list[tuple[str, str]], sep: str = "_") -> Column:
    """Parts joined by ``sep``; ``parts`` is a list of (column, kind) with kind integer, float or text."""
    return F.concat_ws(sep, *[key_part(F.col(c), kind) for c, kind in parts])


def block_stats(cols: list[str], prefix: str) -> dict[str, Column]:
    """Per row over ``cols``, skipping nulls: count, mean, sample std, min and max.

    Std is null below 2 values; mean, min and max are null at 0 values. Variance is computed in two passes
    (mean first) for numeric stability; the mean is worked out once for all values of a row.
    """
    values = [F.col(c).cast("double") for c in cols]
    n = F.lit(len(cols)).cast("long") - null_count(cols)

    def total(terms: list[Column]) -> Column:
        return sum((F.coalesce(t, F.lit(0.0)) for t in terms), F.lit(0.0))
    mean = F.when(n > 0, total(values) / n)
    sq = bind(mean, lambda m: total([(x - m) * (x - m) for x in values]))
    return {
        f"{prefix}_nonnull_count": n,
        f"{prefix}_mean": mean,
        f"{prefix}_std": F.when(n > 1, F.sqrt(sq / (n - 1))),
        f"{prefix}_min": F.array_min(F.array(*values)),
        f"{prefix}_max": F.array_max(F.array(*values)),
    }


def anchor_days(t: str, cols: list[str], template: str = "{c}n") -> dict[str, Column]:
    """``floor(t / 86400) - c``: turns "days since" into the day it happened (fractions survive)."""
    day = F.floor(F.col(t) / F.lit(SECONDS_PER_DAY))
    return {template.format(c=c): day - F.col(c) for c in cols}
