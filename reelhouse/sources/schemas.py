"""Declared shape of the twelve landed source tables, as data.

The schemas are applied on read (nothing is inferred). Keys, references and value rules drive the
audit jobs in :mod:`reelhouse.operators.integrity` and the quarantine step of ingestion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DecimalType, IntegerType, LongType, ShortType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


L, S, TS, NTZ = LongType(), StringType(), TimestampType(), TimestampNTZType()

SOURCE_SCHEMAS: dict[str, StructType] = {
    "store": _schema(("store_id", L, False), ("manager_staff_id", L, True),
                     ("address_id", L, True), ("last_update", TS, True)),
    "staff": _schema(("staff_id", L, False), ("first_name", S, True), ("last_name", S, True),
                     ("address_id", L, True), ("picture", BinaryType(), True), ("email", S, True),
                     ("store_id", L, True), ("active", BooleanType(), True),
                     ("username", S, True), ("password", S, True), ("last_update", TS, True)),
    "address": _schema(("address_id", L, False), ("address", S, True), ("address2", S, True),
                       ("district", S, True), ("city_id", L, True), ("city", S, True),
                       ("country_id", L, True), ("country", S, True), ("postal_code", S, True),
                       ("phone", S, True), ("location", BinaryType(), True),
                       ("last_update", TS, True)),
    "patron": _schema(("customer_id", L, False), ("store_id", L, True), ("first_name", S, True),
                      ("last_name", S, True), ("email", S, True), ("address_id", L, True),
                      ("active", BooleanType(), True), ("create_date", NTZ, True),
                      ("last_update", TS, True)),
    "film": _schema(("film_id", L, False), ("title", S, True), ("description", S, True),
                    ("release_year", ShortType(), True), ("language_id", L, True),
                    ("original_language_id", L, True), ("rental_duration", ShortType(), True),
                    ("rental_rate", DecimalType(4, 2), True), ("length", IntegerType(), True),
                    ("replacement_cost", DecimalType(5, 2), True), ("rating", S, True),
                    ("special_features", ArrayType(S, True), True), ("last_update", TS, True)),
    "film_category": _schema(("film_id", L, True), ("category_id", L, True), ("name", S, True),
                             ("last_update", TS, True)),
    "actor": _schema(("actor_id", L, False), ("first_name", S, True), ("last_name", S, True),
                     ("last_update", TS, True)),
    "film_actor": _schema(("actor_id", L, True), ("film_id", L, True), ("last_update", TS, True)),
    "film_change": _schema(("seq", L, False), ("op", S, True), ("old_film_id", L, True),
                           ("old_title", S, True), ("old_description", S, True),
                           ("new_film_id", L, True), ("new_title", S, True),
                           ("new_description", S, True), ("changed_at", TS, True)),
    "inventory": _schema(("inventory_id", L, False), ("film_id", L, True), ("store_id", L, True),
                         ("last_update", TS, True)),
    "rental": _schema(("rental_id", L, False), ("rental_date", NTZ, True),
                      ("inventory_id", L, True), ("customer_id", L, True),
                      ("return_date", NTZ, True), ("staff_id", L, True), ("last_update", TS, True)),
    "payment": _schema(("payment_id", L, False), ("customer_id", L, True), ("staff_id", L, True),
                       ("rental_id", L, True), ("amount", DecimalType(5, 2), True),
                       ("payment_date", NTZ, True), ("last_update", TS, True)),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Column whose equal values mark redelivered copies of one row, for the feeds that can repeat.
REDELIVERY_KEYS: dict[str, str] = {"rental": "rental_id", "payment": "payment_id",
                                   "film_change": "seq"}

# Declared primary and unique keys (composite keys are tuples of columns).
DECLARED_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("store", ("store_id",)),
    ("store", ("manager_staff_id",)),
    ("staff", ("staff_id",)),
    ("address", ("address_id",)),
    ("patron", ("customer_id",)),
    ("film", ("film_id",)),
    ("film_category", ("film_id", "category_id")),
    ("actor", ("actor_id",)),
    ("film_actor", ("actor_id", "film_id")),
    ("film_change", ("seq",)),
    ("inventory", ("inventory_id",)),
    ("rental", ("rental_id",)),
    ("rental", ("rental_date", "inventory_id", "customer_id")),
    ("payment", ("payment_id",)),
)

# Declared references, child table and column to parent table and column.
DECLARED_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("store", "address_id", "address", "address_id"),
    ("staff", "address_id", "address", "address_id"),
    ("patron", "address_id", "address", "address_id"),
    ("staff", "store_id", "store", "store_id"),
    ("patron", "store_id", "store", "store_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "patron", "customer_id"),
    ("payment", "customer_id", "patron", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
)

# The film ratings and special features the catalogue allows.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
SPECIAL_FEATURES = ("Trailers", "Commentaries", "Deleted Scenes", "Behind the Scenes")


@dataclass(frozen=True)
class Rule:
    """A declared value rule on one column.

    kind is ``not_null``, ``max_length`` (arg = characters), ``domain`` (arg = allowed values,
    applied to every element of an array column) or ``range`` (arg = inclusive low, high).
    """

    table: str
    column: str
    kind: str
    arg: object = None


DECLARED_RULES: tuple[Rule, ...] = (
    Rule("film", "title", "not_null"),
    Rule("film", "title", "max_length", 128),
    Rule("film_category", "name", "max_length", 25),
    Rule("patron", "first_name", "max_length", 45),
    Rule("patron", "last_name", "max_length", 45),
    Rule("patron", "email", "max_length", 50),
    Rule("actor", "first_name", "max_length", 45),
    Rule("actor", "last_name", "max_length", 45),
    Rule("staff", "username", "max_length", 16),
    Rule("address", "address", "max_length", 50),
    Rule("address", "district", "max_length", 20),
    Rule("address", "postal_code", "max_length", 10),
    Rule("address", "phone", "max_length", 20),
    Rule("film", "rating", "domain", RATINGS),
    Rule("film", "special_features", "domain", SPECIAL_FEATURES),
    Rule("film", "length", "range", (0, None)),
    Rule("film", "rental_duration", "range", (0, None)),
    Rule("film", "release_year", "range", (1901, 2155)),
    Rule("film", "rental_rate", "range", ("0", "99.99")),
    Rule("film", "replacement_cost", "range", ("0", "999.99")),
    Rule("payment", "amount", "range", ("-999.99", "999.99")),
)

# Declared column defaults, applied only when an insert omits the column.
DECLARED_DEFAULTS: dict[str, dict[str, object]] = {
    "patron": {"active": True},
    "staff": {"active": True},
    "film": {"rental_duration": 3, "rental_rate": "4.99", "replacement_cost": "19.99",
             "rating": "G"},
}
