"""Column expressions shared by every operator.

All helpers build JVM-side expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: spaces, tabs, line breaks, no-break spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Severity bands: rank order HIGH over MEDIUM over LOW.
SEVERITY_RANK = {"LOW": 0, "MEDIUM": 1, "HIGH": 2}


def col(c: str | Column) -> Column:
    """A column by name (quoted, so names with spaces, dots or dashes work) or as given."""
    if isinstance(c, Column):
        return c
    return F.col(quote(c))


def quote(name: str) -> str:
    """Back-quote a column name for use in `F.col` or SQL text."""
    return "`" + name.replace("`", "``") + "`"


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round half-even to `digits` decimals: rint(x * 10^d) / 10^d, with -0.0 folded to 0.0."""
    scale = float(10**digits)
    return F.rint(col(c) * scale) / scale + 0.0


def r2(c: Column | str) -> Column:
    return round_half_even(c, 2)


def r3(c: Column | str) -> Column:
    return round_half_even(c, 3)


def r4(c: Column | str) -> Column:
    return round_half_even(c, 4)


def round_int(c: Column | str) -> Column:
    """Round half-even to an integer."""
    return F.rint(col(c).cast("double")).cast("int")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double (numeric division in Spark SQL is fractional); null when den is 0
    or either side is null."""
    return F.try_divide(col(num), col(den))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """num / den, 0.0 when the denominator is 0 (the metrics' zero-denominator rule)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def group_value(c: Column | str) -> Column:
    """Protected group as text: trimmed; null or empty means no group; case is kept."""
    t = trim_unicode(col(c).cast("string"))
    return F.when(t != F.lit(""), t)


def yes_no_label(c: Column | str, positive: str = "y", negative: str = "n") -> Column:
    """0/1 label from a Y/N outcome column: trimmed and lower-cased; anything else is null."""
    t = F.lower(trim_unicode(col(c)))
    return (
        F.when(t == F.lit(positive), F.lit(1))
        .when(t == F.lit(negative), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def nan_to_null(c: Column | str) -> Column:
    """Doubles enter as SQL null instead of NaN (NaN >= 0.5 would be true)."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def severity_at_least(value: Column, low: float, medium: float) -> Column:
    """LOW when value >= low, MEDIUM when >= medium, else HIGH (for ratios such as DI)."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value >= F.lit(low), F.lit("LOW"))
        .when(value >= F.lit(medium), F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def severity_at_most(value: Column, low: float = 0.05, medium: float = 0.10, strict: bool = False) -> Column:
    """LOW when value <= low, MEDIUM when <= medium, else HIGH; `strict` uses < instead."""
    if strict:
        lo, mid = value < F.lit(low), value < F.lit(medium)
    else:
        lo, mid = value <= F.lit(low), value <= F.lit(medium)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(lo, F.lit("LOW"))
        .when(mid, F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def severity_rank(sev: Column) -> Column:
    return (
        F.when(sev == "HIGH", F.lit(2))
        .when(sev == "MEDIUM", F.lit(1))
        .when(sev == "LOW", F.lit(0))
    )


def worst_severity(*sevs: Column) -> Column:
    """Worst of several severities (HIGH over MEDIUM over LOW); nulls ignored."""
    worst = F.greatest(*[severity_rank(s) for s in sevs])
    return (
        F.when(worst == 2, F.lit("HIGH"))
        .when(worst == 1, F.lit("MEDIUM"))
        .when(worst == 0, F.lit("LOW"))
    )


def guarded_corr(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation over rows where both sides are non-null; null for a constant side.

    Built from regression moments, so a constant column gives null instead of an error.
    """
    a, b = col(a).cast("double"), col(b).cast("double")
    sxy = F.regr_sxy(a, b)
    sxx = F.regr_sxx(a, b)
    syy = F.regr_syy(a, b)
    den = F.sqrt(sxx * syy)
    return F.when(den > F.lit(0.0), sxy / den)


def day_of(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def month_of(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(day_of(ts), "month")


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in ex]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """bigint, int and double (any numeric) columns, in table order; booleans excluded."""
    from pyspark.sql.types import NumericType

    ex = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in ex]


def text_array(*items: str) -> Column:
    """A literal array<string>."""
    if not items:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(i) for i in items])
