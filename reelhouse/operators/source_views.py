"""Listings over the source model: customers, staff, films, sales and actor filmographies.

Money is summed per the narrowest key first (payments per rental's store or film) and only then
labelled or spread over categories, so the label joins touch aggregated rows. Lists of names are
built per film or per actor and category, groups whose size is set by the cast or the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import first_upper_rest_lower, full_name, insensitive


def paid_rentals(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments whose rental_id names a rental with a known copy, with that copy's film and store.

    Payments without a rental are filtered before the join, so the NULL id never forms a hot
    shuffle partition.
    """
    return (payment.filter(F.col("rental_id").isNotNull())
            .select("payment_id", "rental_id", "amount", "payment_date",
                    F.col("customer_id").alias("payer_id"))
            .join(rental.select("rental_id", "inventory_id"), "rental_id")
            .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id"))


def customer_list(patron: DataFrame, address: DataFrame) -> DataFrame:
    """Patrons with address, postal code, phone, city and country; patrons whose address is
    missing are left out. ``notes`` is ``active`` or the empty string."""
    return (patron.join(address.select("address_id", "address", "postal_code", "phone", "city",
                                       "country"), "address_id")
            .select(F.col("customer_id").alias("ID"),
                    full_name("first_name", "last_name").alias("name"),
                    "address", F.col("postal_code").alias("zip code"), "phone", "city",
                    "country",
                    F.when(F.col("active"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
                    F.col("store_id").alias("SID")))


def staff_list(staff: DataFrame, address: DataFrame) -> DataFrame:
    """Staff with address, postal code, phone, city and country; staff without address left out."""
    return (staff.join(address.select("address_id", "address", "postal_code", "phone", "city",
                                      "country"), "address_id")
            .select(F.col("staff_id").alias("ID"),
                    full_name("first_name", "last_name").alias("name"),
                    "address", F.col("postal_code").alias("zip code"), "phone", "city",
                    "country", F.col("store_id").alias("SID")))


def _cast_text(film_actor: DataFrame, actor: DataFrame, proper_case: bool) -> DataFrame:
    """Per film id: every cast entry ``first last`` joined with ', ' in byte order."""
    first, last = F.col("first_name"), F.col("last_name")
    if proper_case:
        first, last = first_upper_rest_lower(first), first_upper_rest_lower(last)
    names = (film_actor.select("film_id", "actor_id")
             .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
             .select("film_id", F.concat(first, F.lit(" "), last).alias("entry")))
    return names.groupBy("film_id").agg(
        F.array_join(F.array_sort(F.collect_list("entry")), ", ").alias("actors"))


def film_list(film: DataFrame, film_category: DataFrame, film_actor: DataFrame,
              actor: DataFrame, proper_case: bool = False) -> DataFrame:
    """One row per film and distinct category name (NULL category when it has none), with the
    cast in one text. ``proper_case`` writes each name as one capital then lower case."""
    categories = film_category.select("film_id", F.col("name").alias("category")).distinct()
    return (film.select("film_id", "title", "description", "rental_rate", "length", "rating")
            .join(categories, "film_id", "left")
            .join(_cast_text(film_actor, actor, proper_case), "film_id", "left")
            .select(F.col("film_id").alias("FID"), "title", "description", "category",
                    F.col("rental_rate").alias("price"), "length", "rating", "actors"))


def sales_by_store_id(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                      store: DataFrame, address: DataFrame, staff: DataFrame) -> DataFrame:
    """Per store of the copy with at least one paid rental and whose address and manager exist:
    ``store_id, city, country, manager, total_sales``."""
    per_store = (paid_rentals(payment, rental, inventory)
                 .groupBy("store_id").agg(F.sum("amount").alias("total_sales")))
    labels = (store.select("store_id", "address_id", "manager_staff_id")
              .join(address.select("address_id", "city", "country"), "address_id")
              .join(staff.select(F.col("staff_id").alias("manager_staff_id"),
                                 full_name("first_name", "last_name").alias("manager")),
                    "manager_staff_id"))
    return (labels.join(per_store, "store_id")
            .select("store_id", "city", "country", "manager",
                    F.col("total_sales").cast("decimal(15,2)").alias("total_sales")))


def sales_by_store(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                   store: DataFrame, address: DataFrame, staff: DataFrame) -> DataFrame:
    """Payments for rentals per store of the copy, labelled ``city,country`` and by manager;
    stores whose address or manager is missing have no row. Sorted by country, then city."""
    return (sales_by_store_id(payment, rental, inventory, store, address, staff)
            .orderBy("country", "city", "store_id")
            .select(F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
                    "manager", "total_sales"))


def sales_by_film_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                           film: DataFrame, film_category: DataFrame) -> DataFrame:
    """Payments for rentals per category name, highest first; a film in several categories
    counts fully in each."""
    per_film = (paid_rentals(payment, rental, inventory)
                .join(film.select("film_id"), "film_id", "left_semi")
                .groupBy("film_id").agg(F.sum("amount").alias("sales")))
    names = film_category.select("film_id", F.col("name").alias("category")).distinct()
    return (per_film.join(names, "film_id")
            .groupBy("category").agg(F.sum("sales").cast("decimal(15,2)").alias("total_sales"))
            .orderBy(F.col("total_sales").desc(), F.col("category")))


def actor_info(actor: DataFrame, film_actor: DataFrame, film_category: DataFrame,
               film: DataFrame) -> DataFrame:
    """Per actor: ``Category: T1, T2; Category2: T3`` over the actor's films, titles sorted
    ignoring case and accents, categories by name; NULL when the actor has no entry."""
    names = film_category.groupBy("category_id").agg(F.min("name").alias("category"))
    titled = (film_actor.select("actor_id", "film_id").distinct()
              .join(film_category.select("film_id", "category_id").distinct(), "film_id")
              .join(film.filter(F.col("title").isNotNull()).select("film_id", "title"),
                    "film_id"))
    per_category = (titled.groupBy("actor_id", "category_id")
                    .agg(F.sort_array(F.collect_list(F.struct(
                        insensitive("title").alias("k"), F.col("title").alias("t"),
                        F.col("film_id").alias("f")))).alias("titles"))
                    .join(names, "category_id")
                    .select("actor_id", "category",
                            F.concat(F.col("category"), F.lit(": "),
                                     F.array_join(F.transform("titles", lambda x: x["t"]), ", "))
                            .alias("entry")))
    per_actor = (per_category.groupBy("actor_id")
                 .agg(F.array_sort(F.array_distinct(F.collect_list(
                     F.struct(F.col("category").alias("c"), F.col("entry").alias("e")))))
                      .alias("entries"))
                 .select("actor_id",
                         F.array_join(F.transform("entries", lambda x: x["e"]), "; ")
                         .alias("film_info")))
    return (actor.select("actor_id", "first_name", "last_name")
            .join(per_actor, "actor_id", "left"))
