"""What changed between two states of the star, and nightly loads that store only that.

Two states are compared by checksums per table and month, which do not depend on the order of rows
or on files. Rows are matched one by one only in months whose checksums differ, so the cost of a
load or of a comparison follows the changes, apart from one pass over the narrow facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_of_day_key
from ..operators import dimensions as D
from ..operators import facts as Fa
from ..operators import rollups as R
from ..sources.landing import read_source
from . import tables as T
from .star import PublishedStar, open_table, read_star
from .tables import PARTITION_COLUMN

# What identifies a row of each star table.
ROW_KEYS = {
    "dim_date": ["date_id"], "dim_customer": ["customer_id"], "dim_category": ["category_id"],
    "dim_film": ["film_id"], "dim_actor": ["actor_id"], "dim_store": ["store_id"],
    "fact_rental": ["rental_id"], "fact_payment": ["payment_id"],
    "fact_film_actor": ["film_key", "actor_key"],
    "agg_rental_by_film_store_month": [PARTITION_COLUMN, "film_key", "store_key"],
    "agg_payment_by_customer_month": [PARTITION_COLUMN, "customer_key"],
}
DAY_KEYS = {"fact_rental": "rental_date_id", "fact_payment": "payment_date_id"}
BY_MONTH = (*DAY_KEYS, "agg_rental_by_film_store_month", "agg_payment_by_customer_month")


def month_of(name: str) -> Column:
    """The month of a row of star table ``name``; NULL in tables that are not kept by month."""
    if name in DAY_KEYS:
        return month_of_day_key(DAY_KEYS[name])
    return F.col(PARTITION_COLUMN) if name in BY_MONTH else F.lit(None).cast("int")


def within(month: Column, months: list[int | None]) -> Column:
    """Whether ``month`` is one of ``months``, NULL included."""
    known = month.isin([m for m in months if m is not None])
    return F.coalesce(known, F.lit(None in months))


def differing_months(name: str, old: DataFrame, new: DataFrame) -> list[int | None]:
    """The months in which two states of table ``name`` hold different rows; for a table that is
    not kept by month, ``[None]`` if anything differs. There is one row to collect per month."""
    def checksums(df: DataFrame) -> DataFrame:
        marked = F.xxhash64(*[c for name in df.columns for c in (F.col(name), F.isnull(name))])
        half = F.lit((1 << 32) - 1)
        return df.groupBy(month_of(name).alias("month")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(marked.bitwiseAND(half)).alias("low"),
            F.sum(F.shiftrightunsigned(marked, 32)).alias("high"))

    found = checksums(old).unionByName(checksums(new)).groupBy("month").agg(
        F.count(F.lit(1)).alias("states"), F.collect_set(F.struct("n", "low", "high")).alias("sums"))
    return [row.month for row in found.filter("states = 1 or size(sums) > 1").collect()]


def row_changes(name: str, old: DataFrame, new: DataFrame, by_month: bool = True) -> DataFrame:
    """The rows that differ between two states of table ``name``: year_month, change (``added``,
    ``removed`` or ``changed``), old and new (whole rows).

    Rows match by their key and month; with ``by_month`` false by their key alone, and then a row
    that changed its month counts for the new one.
    """
    sides = [df.select(*ROW_KEYS[name], month_of(name).alias(f"{side}_month"),
                       F.struct("*").alias(side)) for side, df in (("old", old), ("new", new))]
    same = [sides[0][key] == sides[1][key] for key in ROW_KEYS[name]]
    if by_month:
        same.append(F.col("old_month").eqNullSafe(F.col("new_month")))
    joined = sides[0].join(sides[1], reduce(Column.__and__, same), "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed") \
        .otherwise("changed")
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.coalesce("new_month", "old_month").alias(PARTITION_COLUMN), change.alias("change"),
        "old", "new")


def _months(star: PublishedStar, name: str, months: list[int | None]) -> DataFrame:
    """Only these months of a published table, other folders are not read; or all of a table that
    is not kept by month."""
    if name not in BY_MONTH:
        return getattr(star, name)
    found = T.month_folders(star.spark, star.root, star.folders[name])
    return open_table(star.spark, name, [f"{star.root}/{found[m]}" for m in months if m in found])


def compare_versions(old: PublishedStar, new: PublishedStar, target_root: str) -> DataFrame:
    """Count the rows that differ between two published versions of the star, per table and month,
    and write them with their old and new values as a published version of ``target_root``.

    Returns table_name, year_month (NULL for tables that are not kept by month), rows_added,
    rows_removed and rows_changed, for tables and months with differences. Months that both versions
    keep in the same folder are equal without being read. Neither version is changed.
    """
    spark, version, counts = old.spark, T.new_version(), []
    for name in ROW_KEYS:
        if name in BY_MONTH:
            before, after = (T.month_folders(spark, star.root, star.folders[name])
                             for star in (old, new))
            asked = [m for m in {*before, *after} if old.root != new.root
                     or before.get(m) != after.get(m)]
        else:
            asked = [None] if old.root != new.root or old.folders[name] != new.folders[name] else []
        months = differing_months(name, _months(old, name, asked), _months(new, name, asked)) \
            if asked else []
        if not months:
            continue
        path = f"{target_root}/{version}/{name}"
        row_changes(name, _months(old, name, months), _months(new, name, months)) \
            .write.mode("errorifexists").parquet(path)
        counts.append(spark.read.parquet(path).groupBy(PARTITION_COLUMN).agg(
            *[F.count_if(F.col("change") == change).alias(f"rows_{change}")
              for change in ("added", "removed", "changed")])
            .select(F.lit(name).alias("table_name"), "*"))
    T.mark_published(spark, target_root, version)
    none = spark.createDataFrame([], f"table_name string, {PARTITION_COLUMN} int, rows_added long, "
                                     "rows_removed long, rows_changed long")
    return reduce(DataFrame.unionByName, counts, none)


def update_warehouse(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Bring the newest published star under ``target_root`` up to date with the landed tables.

    The result equals a full rebuild, but only dimensions and months that differ are written; the
    new version keeps the earlier folders of all others. It is published when all tables are
    written, and not at all if nothing changed. Returns per fact and month with changes: fact
    (``rental`` or ``payment``), year_month, rows_added and rows_changed.
    """
    old, src = read_star(spark, target_root), read_source(spark, source_root)
    version, folders = T.new_version(), dict(old.folders)
    now: dict[str, DataFrame] = {}
    changed: dict[str, list[int | None]] = {}

    def renew(name: str, fresh: DataFrame, among: list[int | None] | None = None) -> DataFrame:
        """Table ``name`` as in ``fresh``, of which only what differs is written. ``among`` names
        the months that ``fresh`` covers, if not all."""
        before = getattr(old, name) if among is None else _months(old, name, among)
        months = changed[name] = differing_months(name, before, fresh)
        path = f"{version}/{name}"
        if months and name in BY_MONTH:
            T.write_months(fresh.filter(within(month_of(name), months))
                           .withColumn(PARTITION_COLUMN, month_of(name)), f"{target_root}/{path}")
            kept = T.month_folders(spark, target_root, old.folders[name])
            folders[name] = [f for month, f in kept.items() if month not in months] \
                + list(T.month_folders(spark, target_root, [path]).values())
        elif months:
            fresh.write.mode("errorifexists").parquet(f"{target_root}/{path}")
            folders[name] = [path]
        now[name] = open_table(spark, name, [f"{target_root}/{f}" for f in folders[name]])
        return now[name]

    def changes(name: str) -> DataFrame:
        """The changed rows of a fact, from its changed months alone."""
        new = open_table(spark, name, [f"{target_root}/{f}" for f in folders[name]
                                       if f.startswith(version)])
        return row_changes(name, _months(old, name, changed[name]), new, by_month=False)

    renew("dim_date", D.dim_date(src.raw["rental"], src.raw["payment"]))
    renew("dim_customer", D.dim_customer(src.patron, src.address))
    renew("dim_category", D.dim_category(src.film_category))
    renew("dim_film", D.dim_film(src.film, src.film_category))
    renew("dim_actor", D.dim_actor(src.actor))
    renew("dim_store", D.dim_store(src.store, src.address, src.staff))
    renew("fact_rental", Fa.fact_rental(src.split_by("rental", "inventory_id")[0], src.inventory,
                                        now["dim_customer"], now["dim_film"], now["dim_store"]))
    renew("fact_payment", Fa.fact_payment_of_parts(
        *src.split_by("payment", "rental_id"), now["dim_customer"], now["fact_rental"]))
    renew("fact_film_actor", Fa.fact_film_actor(src.film_actor, now["dim_film"],
                                                now["dim_actor"]))

    # A rollup month can change through its own facts, through days that joined the calendar, and,
    # for rentals, through payments of any later month.
    days = row_changes("dim_date", old.dim_date, now["dim_date"]) \
        .select(month_of_day_key(F.coalesce("new.date_id", "old.date_id")).alias("month"))
    days = [row.month for row in days.distinct().collect()]
    paid = changes("fact_payment").select(F.explode(F.array("old.rental_key", "new.rental_key"))
                                          .alias("rental_key")).distinct()
    paid = now["fact_rental"].join(paid, "rental_key", "left_semi") \
        .select(month_of("fact_rental").alias("month"))
    rented = list({*days, *changed["fact_rental"], *(r.month for r in paid.distinct().collect())})
    renew("agg_rental_by_film_store_month", R.agg_rental_by_film_store_month(
        now["fact_rental"].filter(within(month_of("fact_rental"), rented)), now["fact_payment"],
        now["dim_date"]), rented)
    booked = list({*days, *changed["fact_payment"]})
    renew("agg_payment_by_customer_month", R.agg_payment_by_customer_month(
        now["fact_payment"].filter(within(month_of("fact_payment"), booked)), now["dim_date"]),
        booked)

    if any(changed.values()):
        T.mark_published(spark, target_root, version, folders)
    return reduce(DataFrame.unionByName, [
        changes(name).groupBy(PARTITION_COLUMN)
        .agg(F.count_if(F.col("change") == "added").alias("rows_added"),
             F.count_if(F.col("change") == "changed").alias("rows_changed"))
        .filter("rows_added + rows_changed > 0").select(F.lit(fact).alias("fact"), "*")
        for fact, name in (("rental", "fact_rental"), ("payment", "fact_payment"))])
