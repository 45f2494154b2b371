"""The warehouse build and its storage-facing jobs.

:func:`build_warehouse` rebuilds the whole star from one source model in dependency order, writing
each layer and reading it back before the next: the dimensions are numbered once, the facts join
the written dimensions, and the rollups read the written facts, so no layer recomputes another and
lineage stays short. Facts and rollups are partitioned by month. The version is published only
after all eleven tables are written (see :mod:`reelhouse.plans.tables`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_of_day_key
from ..operators import dimensions as D
from ..operators import facts as Fa
from ..operators import reports as Rp
from ..operators import rollups as R
from ..operators import source_views as SV
from ..sources.landing import Source, read_source
from . import tables as T
from .sql_functions import register_routines
from .star import DIMENSIONS, Star, open_table, read_star
from .tables import PARTITION_COLUMN


def build_warehouse(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Full rebuild of the eleven star tables under a new version of ``target_root``; returns
    ``table_name, row_count`` for each table once the version is published."""
    return write_star(spark, read_source(spark, source_root), target_root)


def write_star(spark: SparkSession, src: Source, target_root: str) -> DataFrame:
    """:func:`build_warehouse` from a source model that is open already."""
    version = T.new_version()
    base = f"{target_root}/{version}"
    written: dict[str, DataFrame] = {}

    def land(name: str, df: DataFrame, partition: str | None = None) -> DataFrame:
        path = f"{base}/{name}"
        if partition:
            T.write_months(df.withColumn(PARTITION_COLUMN, month_of_day_key(partition))
                           if partition != PARTITION_COLUMN else df, path)
        else:
            df.write.mode("errorifexists").parquet(path)
        written[name] = open_table(spark, name, [path])
        return written[name]

    dims = {
        "dim_date": D.dim_date(src.raw["rental"], src.raw["payment"]),
        "dim_customer": D.dim_customer(src.patron, src.address),
        "dim_category": D.dim_category(src.film_category),
        "dim_film": D.dim_film(src.film, src.film_category),
        "dim_actor": D.dim_actor(src.actor),
        "dim_store": D.dim_store(src.store, src.address, src.staff),
    }
    for name in DIMENSIONS:
        land(name, dims[name])
    fact_rental = land("fact_rental", Fa.fact_rental(
        src.split_by("rental", "inventory_id")[0], src.inventory, written["dim_customer"],
        written["dim_film"], written["dim_store"]), "rental_date_id")
    fact_payment = land("fact_payment", Fa.fact_payment_of_parts(
        *src.split_by("payment", "rental_id"), written["dim_customer"], fact_rental),
        "payment_date_id")
    land("fact_film_actor", Fa.fact_film_actor(src.film_actor, written["dim_film"],
                                               written["dim_actor"]))
    land("agg_rental_by_film_store_month",
         R.agg_rental_by_film_store_month(fact_rental, fact_payment, written["dim_date"]),
         PARTITION_COLUMN)
    land("agg_payment_by_customer_month",
         R.agg_payment_by_customer_month(fact_payment, written["dim_date"]), PARTITION_COLUMN)
    T.mark_published(spark, target_root, version, {name: [f"{version}/{name}"] for name in written})
    return load_report(written)


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table, as one query."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def export_facts_by_month(spark: SparkSession, fact_rental: DataFrame, fact_payment: DataFrame,
                          target_root: str) -> DataFrame:
    """Write the facts as ``fact=…/year_month=…`` folders, replacing only the months being
    written (dynamic partition overwrite), and report rows and amounts per fact and month."""
    for name, df, day_key in (("rental", fact_rental, "rental_date_id"),
                              ("payment", fact_payment, "payment_date_id")):
        (df.withColumn(PARTITION_COLUMN, month_of_day_key(day_key))
         .hint("rebalance", PARTITION_COLUMN)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION_COLUMN).parquet(f"{target_root}/fact={name}"))
    rentals = spark.read.parquet(f"{target_root}/fact=rental")
    payments = spark.read.parquet(f"{target_root}/fact=payment")
    return (rentals.groupBy(PARTITION_COLUMN)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit("rental").alias("fact"), PARTITION_COLUMN, "row_count",
                    F.lit(None).cast("decimal(25,2)").alias("amount_total"))
            .unionByName(payments.groupBy(PARTITION_COLUMN)
                         .agg(F.count(F.lit(1)).alias("row_count"),
                              F.sum("amount").cast("decimal(25,2)").alias("amount_total"))
                         .select(F.lit("payment").alias("fact"), PARTITION_COLUMN, "row_count",
                                 "amount_total")))


def star_reports(s: Star) -> dict[str, DataFrame]:
    """The seven reports over the star."""
    by_customer = Rp.customer_lifetime_value_by_id(s.dim_customer, s.fact_rental, s.fact_payment,
                                                   s.dim_date)
    by_film = Rp.film_performance_by_id(s.dim_film, s.fact_rental, s.fact_payment, s.dim_store)
    return {
        "rental_summary": Rp.rental_summary(s.fact_rental, s.dim_customer, s.dim_film,
                                            s.dim_store, s.dim_date),
        "payment_summary": Rp.payment_summary(s.fact_payment, s.dim_customer, s.dim_date),
        "film_performance": by_film.select(*Rp.FILM_PERFORMANCE_COLUMNS),
        "customer_lifetime_value": by_customer,
        "store_performance": Rp.store_performance(s.dim_store, s.fact_rental, s.fact_payment),
        "top_customers": Rp.top_customers(by_customer),
        "top_films": Rp.top_films(by_film),
    }


def refresh_reports(spark: SparkSession, star_root: str, target_root: str) -> DataFrame:
    """Write the seven star reports from the last published star, as one new published version of
    ``target_root``; returns ``report_name, row_count``.

    The star is not rebuilt, and all reports read the version that was newest when the run began,
    even if another is published meanwhile. Readers see the reports of a run together.
    """
    star, version = read_star(spark, star_root), T.new_version()
    paths = {name: f"{target_root}/{version}/{name}" for name in star_reports(star)}
    for name, df in star_reports(star).items():
        df.write.mode("errorifexists").parquet(paths[name])
    T.mark_published(spark, target_root, version)
    return load_report({name: spark.read.parquet(path) for name, path in paths.items()}) \
        .withColumnRenamed("table_name", "report_name")


def report_frames(src: Source, star: Star) -> dict[str, DataFrame]:
    """The twelve reports under the names SQL users query them by, star reports first."""
    return {
        **{f"vw_{name}": df for name, df in star_reports(star).items()
           if not name.startswith("top_")},
        "customer_list": SV.customer_list(src.patron, src.address),
        "film_list": SV.film_list(src.film, src.film_category, src.film_actor, src.actor),
        "nicer_but_slower_film_list": SV.film_list(src.film, src.film_category, src.film_actor,
                                                   src.actor, proper_case=True),
        "staff_list": SV.staff_list(src.staff, src.address),
        "sales_by_store": SV.sales_by_store(src.payment, src.rental, src.inventory, src.store,
                                            src.address, src.staff),
        "sales_by_film_category": SV.sales_by_film_category(src.payment, src.rental,
                                                            src.inventory, src.film,
                                                            src.film_category),
        "actor_info": SV.actor_info(src.actor, src.film_actor, src.film_category, src.film),
    }


def register_views(spark: SparkSession, src: Source, star: Star) -> DataFrame:
    """Expose the source tables, the star tables and the twelve reports as temporary views, and
    the routines as SQL functions; returns ``name, kind, columns`` for each registered name."""
    listed = []
    for name, df in src.tables.items():
        df.createOrReplaceTempView(name)
        listed.append((name, "source", ", ".join(df.columns)))
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)
        listed.append((name, "star", ", ".join(df.columns)))
    for name, df in report_frames(src, star).items():
        df.createOrReplaceTempView(name)
        listed.append((name, "report", ", ".join(df.columns)))
    for name in register_routines(spark):
        listed.append((name, "function", ""))
    return spark.createDataFrame(listed, "name string, kind string, columns string")
