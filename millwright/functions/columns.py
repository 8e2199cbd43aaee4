"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Money and quantities stay decimal end to end; ratios that
must round half away from zero are computed exactly (integer arithmetic for
counts and day numbers, decimal arithmetic for amounts) so the rounding never
depends on binary floating point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

QTY_T = "decimal(18,3)"
MONEY_T = "decimal(18,4)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(status: str | Column = "status") -> Column:
    """True for a document that is not cancelled; a null status is not live.

    Status text is compared exactly (case and spaces count).
    """
    s = col(status)
    # written as two plain predicates so Parquet can push both down; never null
    return s.isNotNull() & (s != F.lit("CANCELLED"))


def status_is(value: str, status: str | Column = "status") -> Column:
    """True when the status equals ``value`` exactly; false for a null status."""
    s = col(status)
    return s.isNotNull() & (s == F.lit(value))


def line_total(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """quantity x unit_price rounded half away from zero to 4 places; null if a factor is null."""
    return F.round(col(quantity) * col(unit_price), 4).cast(MONEY_T)


def zero_if_null(c: str | Column, dtype: str | None = None) -> Column:
    zero = F.lit(0) if dtype is None else F.lit(0).cast(dtype)
    return F.coalesce(col(c), zero)


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp-without-zone literal (refresh times, as-of stamps)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(value))


def date_literal(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from ``start`` to ``end`` (counts date boundaries; may be negative)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def year_range(ts: str | Column, first_year: int, last_year: int | None = None) -> Column:
    """Half-open timestamp range test for whole years.

    Written as a range (not ``year(ts) = y``) so Parquet can prune row groups
    and pages with the pushed-down min/max statistics.
    """
    last_year = first_year if last_year is None else last_year
    return (col(ts) >= ts_literal(f"{first_year}-01-01 00:00:00")) & (
        col(ts) < ts_literal(f"{last_year + 1}-01-01 00:00:00")
    )


def date_range(ts: str | Column, start: str, end: str) -> Column:
    """Inclusive range on the calendar date of a timestamp, as a pushable range."""
    end_next = (dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat()
    return (col(ts) >= ts_literal(f"{start} 00:00:00")) & (col(ts) < ts_literal(f"{end_next} 00:00:00"))


def calendar_parts(ts: str | Column, prefix: str = "") -> dict[str, Column]:
    c = col(ts)
    return {
        f"{prefix}year": F.year(c),
        f"{prefix}month": F.month(c),
        f"{prefix}quarter": F.quarter(c),
    }


def _sign_round_div(num: Column, den: Column, places: int) -> Column:
    """round(num / den, places) half away from zero for integers, den > 0, exactly."""
    scale = 10**places
    n = num.cast("long")
    d = den.cast("long")
    # floor of a non-negative quotient, on decimals so it stays exact
    mag = F.floor(
        (F.abs(n).cast("decimal(38,0)") * F.lit(2 * scale) + d.cast("decimal(38,0)"))
        / (d.cast("decimal(38,0)") * F.lit(2))
    ).cast("long")
    return F.when(n < 0, -mag).otherwise(mag)


def ratio_round(num: str | Column, den: str | Column, places: int = 1, scale_by: int = 1) -> Column:
    """round(scale_by * num / den, places) half away from zero, exact for integers.

    Null when ``den`` is 0 or null. Returns decimal(38, places).
    """
    n = col(num).cast("long") * F.lit(scale_by)
    d = col(den).cast("long")
    q = _sign_round_div(n, d, places)
    out = (q.cast("decimal(38,0)") / F.lit(10**places)).cast(DecimalType(38, places))
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(out)


def pct_count(part: str | Column, whole: str | Column) -> Column:
    """round(100 * part / whole, 1) half away from zero for counts; null on 0."""
    return ratio_round(part, whole, 1, scale_by=100)


def pct_decimal(part: str | Column, whole: str | Column, places: int = 1) -> Column:
    """round(100 * part / whole, places) half away from zero for decimals; null on 0 or null."""
    p = col(part)
    w = col(whole)
    return F.when(w.isNull() | (w == 0), F.lit(None)).otherwise(
        F.round(p.cast("decimal(38,10)") * F.lit(100) / w.cast("decimal(38,10)"), places)
    )


def mean_days(total: str | Column, count: str | Column, places: int = 1) -> Column:
    """Mean of integer day counts as a double rounded half away from zero.

    ``total`` is the summed day counts and ``count`` the number of values;
    null when there are none.
    """
    return ratio_round(total, count, places).cast("double")


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select and cast the columns named in a DDL schema string, in that order.

    ``spec`` reads like ``"a bigint, b decimal(18,4), c string"``. Decimals of
    fewer than ten digits hold ratios; one too large for its column is null.
    """
    schema = StructType.fromDDL(spec)
    ratio = lambda kind: isinstance(kind, DecimalType) and kind.precision < 10
    return df.select(
        *[(F.col(f.name).try_cast(f.dataType) if ratio(f.dataType) else F.col(f.name).cast(f.dataType)).alias(f.name) for f in schema.fields]
    )
