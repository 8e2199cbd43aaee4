"""Master-data helpers: calendar, idempotent loads on several natural keys, key resolution, address merges.

Loads by natural key are decided in order, in rounds of aggregates and joins on
one key each, so matching a row on code *or* name never becomes a nested-loop
join. Key resolution swaps names or codes for ids with a left join and returns
the rows that found no id separately, so nothing is dropped silently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import conform
from millwright.session import checkpoint_root

# Day and month names per locale, Monday first and January first.
DAY_NAMES = {
    "en": ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"],
    "tr": ["Pazartesi", "Salı", "Çarşamba", "Perşembe", "Cuma", "Cumartesi", "Pazar"],
}
MONTH_NAMES = {
    "en": ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"],
    "tr": ["Ocak", "Şubat", "Mart", "Nisan", "Mayıs", "Haziran", "Temmuz", "Ağustos", "Eylül", "Ekim", "Kasım", "Aralık"],
}


def calendar_from_dates(dates: DataFrame, date_col: str = "day", locale: str = "en") -> DataFrame:
    """Calendar attributes for each date: yyyymmdd key, year, quarter, month and name,
    ISO week, ISO weekday 1-7 and name, weekday flag."""
    d = F.col(date_col)
    iso_day = F.weekday(d) + 1
    days = F.array(*[F.lit(x) for x in DAY_NAMES[locale]])
    months = F.array(*[F.lit(x) for x in MONTH_NAMES[locale]])
    out = dates.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("date_key"),
        d.alias("day"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.element_at(months, F.month(d)).alias("month_name"),
        F.weekofyear(d).alias("iso_week"),
        iso_day.alias("iso_weekday"),
        F.element_at(days, iso_day).alias("day_name"),
        (iso_day <= 5).alias("is_weekday"),
    )
    return conform(
        out,
        "date_key int, day date, year int, quarter int, month int, month_name string, iso_week int, iso_weekday int, day_name string, is_weekday boolean",
    )


def calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date, locale: str = "en") -> DataFrame:
    """One row per day from ``start`` to ``end`` (end exclusive)."""
    span = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.date_sub(F.lit(str(end)).cast("date"), 1))).alias("day")
    )
    return calendar_from_dates(span, "day", locale)


def calendar_for(dates: DataFrame, date_col: str, locale: str = "en") -> DataFrame:
    """Calendar covering every day between the earliest and latest date of a column."""
    bounds = dates.agg(F.min(F.to_date(date_col)).alias("lo"), F.max(F.to_date(date_col)).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return calendar_from_dates(days, "day", locale)


def name_key(column: str | Column) -> Column:
    """Names are equal if they are so in lower case and without trailing spaces."""
    return F.rtrim(F.lower(F.col(column) if isinstance(column, str) else column))


def insert_missing(target: DataFrame, source: DataFrame, order: list[str], **keys: str | Column) -> DataFrame:
    """Decide which rows of ``source`` an idempotent load adds to ``target``.

    Rows are decided one at a time in the order of the ``order`` columns, which
    must tell all rows apart: a row is added unless a stored or an earlier added
    row has the same value of any of ``keys`` (columns or expressions over both
    tables). Null keys equal nothing. Returns the source rows with ``added`` and
    ``known_by``, the first key by which a row was known already.

    Rows that wait for each other are decided in rounds. A row that comes first
    under all of its keys among the undecided is added, and every later row
    that shares a key with it is refused, so a round needs one aggregate and one
    join per key. The first undecided row is always decided.
    """
    checkpoint_root(source.sparkSession)
    names = list(keys)
    columns = {f"_{name}": F.col(key) if isinstance(key, str) else key for name, key in keys.items()}
    place = F.struct(*order)
    rows = source.withColumns(columns).withColumn("_place", place).checkpoint(eager=True)
    stored_keys = target.select(*[column.alias(name) for name, column in columns.items()])

    def without_known(waiting: DataFrame, known: DataFrame) -> DataFrame:
        for name in columns:
            waiting = waiting.join(known.select(name).dropna().distinct(), name, "left_anti")
        return waiting

    waiting = without_known(rows.select("_place", *columns), stored_keys).checkpoint(eager=True)
    added = waiting.limit(0)
    while not waiting.isEmpty():
        first = waiting
        for name in columns:
            lowest = waiting.groupBy(name).agg(F.min("_place").alias("_lowest")).dropna(subset=[name])
            first = first.join(lowest, name, "left").filter(F.col("_lowest").isNull() | (F.col("_place") == F.col("_lowest"))).drop("_lowest")
        first = first.select(added.columns).checkpoint(eager=True)
        added = added.unionByName(first)
        waiting = without_known(waiting.join(first, "_place", "left_anti"), first).select(added.columns).checkpoint(eager=True)
    added = added.checkpoint(eager=True)
    # what each row met: a stored row, or the one added row that has its key
    for name in columns:
        old = stored_keys.select(name).dropna().distinct().withColumn("_old", F.lit(True))
        new = added.filter(F.col(name).isNotNull()).select(name, F.col("_place").alias("_new"))
        met = F.col("_old").isNotNull() | F.coalesce(F.col("_new") < F.col("_place"), F.lit(False))
        rows = rows.join(old, name, "left").join(new, name, "left").withColumn(f"_met{name}", met).drop("_old", "_new")
    known_by = F.coalesce(*[F.when(F.col(f"_met_{name}"), F.lit(name)) for name in names])
    return rows.select(*source.columns, known_by.isNull().alias("added"), known_by.alias("known_by"))


def resolve_keys(source: DataFrame, dimension: DataFrame, source_key: str, dimension_key: str, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Swap a natural key for the dimension's id; returns (resolved rows, rows with no match)."""
    dim = dimension.select(F.col(dimension_key).alias(source_key), F.col(id_col).alias("_id")).dropDuplicates([source_key])
    joined = source.join(dim, source_key, "left")
    return joined.filter(F.col("_id").isNotNull()).withColumnRenamed("_id", id_col), joined.filter(F.col("_id").isNull()).drop("_id")


def add_roles(partners: DataFrame, held: DataFrame, reports: DataFrame) -> DataFrame:
    """Give partners the roles reported under their names.

    ``reports`` has ``seq``, ``name`` and ``role_type`` and is taken in the order
    of ``seq``; each is matched to every partner of that name. ``held`` has the
    ``partner_id`` and ``role_type`` of stored roles. Returns ``seq``,
    ``partner_id``, ``role_type`` and ``outcome``: ``added`` for the first report
    of a role that the partner doesn't have, else ``held``; a report under a name
    that no partner bears gives one row without partner, ``unknown_partner``.
    """
    named = partners.select(name_key("partner_name").alias("_name"), "partner_id").dropna()
    matched = reports.withColumn("_name", name_key("name")).join(named, "_name", "left").select("seq", "partner_id", "role_type")
    role = ["partner_id", "role_type"]
    first = matched.dropna(subset=["partner_id"]).groupBy(*role).agg(F.min("seq").alias("_first"))
    # only the first report of a missing role adds it
    new = first.join(held.select(*role).distinct(), role, "left_anti").withColumnRenamed("_first", "seq").withColumn("_new", F.lit(True))
    outcome = F.when(F.col("partner_id").isNull(), "unknown_partner").when(F.col("_new"), "added").otherwise("held")
    return matched.join(new, ["seq", *role], "left").select("seq", *role, outcome.alias("outcome"))


ADDRESS = ["partner_id", "address_type", "address_line", "postal_code"]


def merge_addresses(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """Merge reported addresses into the stored ones of the same partners and types.

    Both have the columns of ``ADDRESS``, where null lines and codes are empty
    text, and ``is_primary``; ``reports`` also has ``seq``, and is taken in that
    order. A report adds its address unless it is there. A primary one becomes
    the only primary address of its partner and type, so the last of them
    decides; without any, the stored flags stay and new addresses are not
    primary. Returns every address of the partners and types that a report names,
    with ``is_primary`` and ``is_new``.
    """
    text = {name: F.coalesce(name, F.lit("")) for name in ADDRESS[2:]}
    primary = F.coalesce("is_primary", F.lit(False))
    group = ADDRESS[:2]
    known = stored.withColumns(text).groupBy(*ADDRESS).agg(F.bool_or(primary).alias("_was"))
    reported = reports.withColumns(text)
    named = reported.groupBy(*group).agg(F.max(F.when(primary, F.struct("seq", *ADDRESS[2:]))).alias("_last"))
    merged = known.join(reported.select(*ADDRESS).distinct().withColumn("_reported", F.lit(True)), ADDRESS, "full_outer").join(named, group)
    chosen = (F.col("address_line") == F.col("_last.address_line")) & (F.col("postal_code") == F.col("_last.postal_code"))
    flag = F.when(F.col("_last").isNotNull(), chosen).otherwise(F.coalesce("_was", F.lit(False)))
    return merged.select(*ADDRESS, flag.alias("is_primary"), F.col("_was").isNull().alias("is_new"))


def partners_by_role(partners: DataFrame, roles: DataFrame, role: str) -> DataFrame:
    """Active partners holding an active ``role``."""
    holders = roles.filter((F.col("role") == role) & (F.col("is_active") == F.lit(True))).select("partner_id")
    return partners.filter(F.col("is_active") == F.lit(True)).join(holders, "partner_id", "left_semi")
