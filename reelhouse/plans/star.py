"""The star schema as a set of DataFrames built from the source model.

:func:`build_star` wires the dimension, fact and rollup builders in dependency order and returns
lazy DataFrames. Reports take the star of :func:`star_for`, which reads a published warehouse where
there is one, so that many reports share one load (see
:func:`reelhouse.plans.warehouse.build_warehouse`). A published star is one fixed version: whatever
is published later, its tables stay as they were when it was opened.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..operators import dimensions as D
from ..operators import facts as Fa
from ..operators import rollups as R
from ..sources.ingest import clean_source
from ..sources.landing import Source, read_source
from . import tables


@dataclass
class Star:
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_category: DataFrame
    dim_film: DataFrame
    dim_actor: DataFrame
    dim_store: DataFrame
    fact_rental: DataFrame
    fact_payment: DataFrame
    fact_film_actor: DataFrame
    agg_rental_by_film_store_month: DataFrame
    agg_payment_by_customer_month: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


STAR_TABLES: tuple[str, ...] = tuple(f.name for f in fields(Star))
DIMENSIONS = ("dim_date", "dim_customer", "dim_category", "dim_film", "dim_actor", "dim_store")
FACTS = ("fact_rental", "fact_payment", "fact_film_actor")
ROLLUPS = ("agg_rental_by_film_store_month", "agg_payment_by_customer_month")


def build_star(src: Source, persist: bool = False) -> Star:
    """All eleven star tables from one source model, with consistent keys."""

    def keep(df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK) if persist else df

    dim_date = keep(D.dim_date(src.raw["rental"], src.raw["payment"]))
    dim_customer = keep(D.dim_customer(src.patron, src.address))
    dim_category = keep(D.dim_category(src.film_category))
    dim_film = keep(D.dim_film(src.film, src.film_category))
    dim_actor = keep(D.dim_actor(src.actor))
    dim_store = keep(D.dim_store(src.store, src.address, src.staff))
    fact_rental = keep(Fa.fact_rental(src.rental, src.inventory, dim_customer, dim_film,
                                      dim_store))
    fact_payment = keep(Fa.fact_payment(src.payment, dim_customer, fact_rental))
    fact_film_actor = Fa.fact_film_actor(src.film_actor, dim_film, dim_actor)
    return Star(
        dim_date=dim_date, dim_customer=dim_customer, dim_category=dim_category,
        dim_film=dim_film, dim_actor=dim_actor, dim_store=dim_store,
        fact_rental=fact_rental, fact_payment=fact_payment, fact_film_actor=fact_film_actor,
        agg_rental_by_film_store_month=R.agg_rental_by_film_store_month(
            fact_rental, fact_payment, dim_date),
        agg_payment_by_customer_month=R.agg_payment_by_customer_month(fact_payment, dim_date),
    )


# Columns of the published tables.
STAR_SCHEMAS = {
    "dim_date": "date_id int, full_date date, date_day smallint, date_month smallint, "
                "date_quarter smallint, date_year int, day_name string, month_name string, "
                "is_weekend boolean",
    "dim_customer": "customer_key bigint, customer_id bigint, first_name string, last_name string, "
                    "email string, customer_status string, address string, city string, "
                    "postal_code string, country string, store_id bigint, "
                    "date_created timestamp_ntz",
    "dim_category": "category_key bigint, category_id bigint, category_name string",
    "dim_film": "film_key bigint, film_id bigint, title string, description string, "
                "release_year smallint, language_id bigint, rating string, length int, "
                "rental_duration smallint, rental_rate decimal(4,2), "
                "replacement_cost decimal(5,2), category string",
    "dim_actor": "actor_key bigint, actor_id bigint, first_name string, last_name string",
    "dim_store": "store_key bigint, store_id bigint, address string, city string, country string, "
                 "manager_name string",
    "fact_rental": "rental_key bigint, rental_id bigint, rental_date_id int, return_date_id int, "
                   "customer_key bigint, film_key bigint, store_key bigint, days_rented int, "
                   "rental_rate decimal(4,2)",
    "fact_payment": "payment_key bigint, payment_id bigint, payment_date_id int, "
                    "customer_key bigint, rental_key bigint, amount decimal(5,2)",
    "fact_film_actor": "film_key bigint, actor_key bigint",
    "agg_rental_by_film_store_month": "year_month int, film_key bigint, store_key bigint, "
                                      "rental_count bigint, revenue decimal(10,2), "
                                      "avg_rental_days decimal(10,2)",
    "agg_payment_by_customer_month": "year_month int, customer_key bigint, total_payments bigint, "
                                     "total_amount decimal(10,2), avg_payment decimal(10,2)",
}


def open_table(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Star table ``name`` from the folders that hold it; without any, it is empty."""
    if not paths:
        return spark.createDataFrame([], STAR_SCHEMAS[name])
    return spark.read.schema(STAR_SCHEMAS[name]).option("recursiveFileLookup", "true") \
        .parquet(*paths)


class PublishedStar(Star):
    """One published version of the star; a table is opened when it is first asked for."""

    def __init__(self, spark: SparkSession, root: str, version: str) -> None:
        self.spark, self.root, self.version = spark, root, version
        self.folders = tables.published_folders(spark, root, version)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in STAR_SCHEMAS:
            raise AttributeError(name)
        df = open_table(self.spark, name, [f"{self.root}/{f}" for f in self.folders[name]])
        setattr(self, name, df)
        return df


def source_for(spark: SparkSession, root: str) -> Source:
    """The source model for ``root``: its newest published ingestion, or the landed tables."""
    version = tables.latest_version(spark, root)
    if version and tables.committed_folders(spark, f"{root}/{version}/source/rental"):
        return clean_source(spark, root)
    return read_source(spark, root)


def star_for(spark: SparkSession, root: str) -> Star:
    """The star for ``root``: its newest published warehouse, or one built from the source.

    It is looked up anew for each call, so rows that another process lands or publishes are seen.
    """
    version = tables.latest_version(spark, root)
    if version:
        star = PublishedStar(spark, root, version)
        if star.folders:
            return star
    return build_star(source_for(spark, root))


def read_star(spark: SparkSession, target_root: str, version: str | None = None) -> PublishedStar:
    """A published star under ``target_root``, the newest if no ``version`` is named."""
    version = version or tables.latest_version(spark, target_root)
    if version is None:
        raise FileNotFoundError(f"no published star under {target_root}")
    return PublishedStar(spark, target_root, version)
