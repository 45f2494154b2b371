"""Patron models on Spark ML: churn scoring, behaviour segments, film recommendations, and a
per-store monthly rental forecast.

Features are built with DataFrame aggregates (one row per patron or per store and month), so the
learners see compact tables; Spark ML fits them distributed. Every model takes a seed so scores
repeat for the same input.
"""

from __future__ import annotations

import math
import operator
import statistics

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_key
from .keys import assign_surrogate_keys

CHURN_FEATURES = ["recency_days", "tenure_days", "log_rentals", "log_spend", "open_share",
                  "active_span_days", "rentals_per_month", "late_share", "avg_payment",
                  "payment_share", "days_since_payment"]


def patron_features(patron: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """One row per patron of behaviour features, measured against the last activity in the data
    (not the wall clock), so reruns on the same input give the same features.

    The measuring moment is a scalar subquery over the facts; every other feature is an
    aggregate per customer, joined to the patron table.
    """
    as_of = rental.agg(F.max("rental_date")).scalar()
    rentals = (rental.groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("rentals"),
                    F.min("rental_date").alias("first_rental"),
                    F.max("rental_date").alias("last_rental"),
                    F.count_if(F.col("return_date").isNull()).alias("open_rentals"),
                    F.count_if(F.datediff(F.col("return_date"), F.col("rental_date")) > 7)
                    .alias("late_rentals")))
    payments = (payment.groupBy("customer_id")
                .agg(F.sum("amount").cast("double").alias("spend"),
                     F.count(F.lit(1)).alias("payments"),
                     F.max("payment_date").alias("last_payment")))
    n = F.coalesce(F.col("rentals"), F.lit(0)).cast("double")
    span = F.coalesce(F.datediff("last_rental", "first_rental"), F.lit(0)).cast("double")
    return (patron.select("customer_id", "store_id", "create_date", "active")
            .join(rentals, "customer_id", "left")
            .join(payments, "customer_id", "left")
            .select(
                "customer_id", "store_id", "active",
                F.coalesce(F.datediff(as_of, "last_rental"),
                           F.datediff(as_of, "create_date")).cast("double").alias("recency_days"),
                F.greatest(F.datediff(as_of, "create_date"), F.lit(0)).cast("double")
                .alias("tenure_days"),
                F.coalesce("rentals", F.lit(0)).alias("rentals"),
                F.coalesce("spend", F.lit(0.0)).alias("spend"),
                F.log1p(n).alias("log_rentals"),
                F.log1p(F.greatest(F.coalesce("spend", F.lit(0.0)), F.lit(0.0)))
                .alias("log_spend"),
                (F.coalesce("open_rentals", F.lit(0)) / F.greatest(n, F.lit(1.0)))
                .alias("open_share"),
                span.alias("active_span_days"),
                (n / F.greatest(span / 30.0, F.lit(1.0))).alias("rentals_per_month"),
                (F.coalesce("late_rentals", F.lit(0)) / F.greatest(n, F.lit(1.0)))
                .alias("late_share"),
                (F.coalesce("spend", F.lit(0.0)) / F.greatest(F.coalesce("payments", F.lit(0)),
                                                              F.lit(1))).alias("avg_payment"),
                (F.coalesce("payments", F.lit(0)) / F.greatest(n, F.lit(1.0)))
                .alias("payment_share"),
                F.coalesce(F.datediff(as_of, "last_payment"), F.lit(10_000)).cast("double")
                .alias("days_since_payment")))


def fit_churn_model(features: DataFrame, train_filter: F.Column) -> PipelineModel:
    """Logistic regression of ``active = false`` on the behaviour features and the home store.

    The fit is deterministic, so the same input always gives the same model and scores.
    """
    labelled = features.filter(train_filter).withColumn(
        "label", (~F.col("active")).cast("double"))
    stages = [
        StringIndexer(inputCol="store_key", outputCol="store_index", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["store_index"], outputCols=["store_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=CHURN_FEATURES + ["store_vec"], outputCol="raw",
                        handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200,
                           regParam=0.01, elasticNetParam=0.0, standardization=False),
    ]
    return Pipeline(stages=stages).fit(_with_store_key(labelled))


def _with_store_key(df: DataFrame) -> DataFrame:
    return df.withColumn("store_key", F.col("store_id").cast("string"))


def score_churn(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``customer_id, p_inactive`` for every row of ``features``."""
    scored = model.transform(_with_store_key(features))
    return scored.select("customer_id",
                         vector_to_array("probability")[1].cast("double").alias("p_inactive"))


def patron_segments(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster patrons into ``k`` segments on recency, frequency and spend (standardised)."""
    cols = ["recency_days", "log_rentals", "log_spend"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=20),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "recency_days",
        "rentals", "spend")


def film_recommendations(patron: DataFrame, film: DataFrame, rental: DataFrame,
                         inventory: DataFrame, n: int = 10, tastes: int = 50,
                         seed: int = 7) -> DataFrame:
    """Top ``n`` films per patron among films the patron has not rented, learned from rental
    counts by implicit-feedback ALS.

    Patrons are clustered by their ALS factors into ``tastes``, and the films ranked once for each
    taste. A patron takes as many films from the top of that ranking as they have rented, and
    ``n`` more, so that ``n`` are left when the rented ones are taken out. The work grows with
    the rentals, not with patrons times films. Patrons who rented nothing yet get the most rented
    films, with a score of 0. Only patrons and films in their tables take part.
    """
    plays = (rental.select("customer_id", "inventory_id")
             .join(inventory.select("inventory_id", "film_id"), "inventory_id")
             .join(patron.select("customer_id"), "customer_id", "left_semi")
             .join(film.select("film_id"), "film_id", "left_semi")
             .groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("plays")))
    # ALS wants ids in the int range, whatever the ids of the tables are.
    users = assign_surrogate_keys(plays.select("customer_id").distinct(), "customer_id", "user")
    items = assign_surrogate_keys(film.select("film_id").distinct(), "film_id", "item")
    numbered = plays.join(users, "customer_id").join(items, "film_id").select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.col("plays").cast("float"))
    if numbered.isEmpty():
        return plays.select("customer_id", "film_id", F.lit(1).alias("rank"),
                            F.lit(0.0).alias("score")).limit(0)
    model = ALS(userCol="user", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=16,
                maxIter=10, regParam=0.05, alpha=10.0, seed=seed, nonnegative=True).fit(numbered)
    factors = model.userFactors.select("id", array_to_vector("features").alias("features"))
    clusters = KMeans(k=tastes, seed=seed, maxIter=20, predictionCol="taste").fit(factors)
    centres = F.explode(F.array(*[
        F.struct(F.lit(i).alias("taste"), F.array(*map(F.lit, map(float, c))).alias("centre"))
        for i, c in enumerate(clusters.clusterCenters())])).alias("t")
    liking = F.aggregate(F.zip_with("t.centre", "features", lambda a, b: a * b), F.lit(0.0),
                         lambda total, x: total + x)
    ranked = model.itemFactors.select("id", "features", centres).select(
        F.col("id").alias("item"), "t.taste", liking.alias("score"))
    order = Window.partitionBy("taste").orderBy(F.col("score").desc(), "item")
    ranked = ranked.withColumn("place", F.row_number().over(order))
    seen = plays.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("seen"))
    places = clusters.transform(factors).select(F.col("id").alias("user"), "taste") \
        .join(users, "user").join(seen, "customer_id") \
        .select("customer_id", "taste", F.explode(F.sequence(F.lit(1), F.col("seen") + n))
                .alias("place"))
    unseen = places.join(ranked, ["taste", "place"]).join(items, "item") \
        .join(plays.select("customer_id", "film_id"), ["customer_id", "film_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    known = (unseen.withColumn("rank", rank).filter(F.col("rank") <= n)
             .select("customer_id", "film_id", F.col("rank").cast("int"), "score"))
    favourites = plays.groupBy("film_id").agg(F.sum("plays").alias("plays")) \
        .orderBy(F.desc("plays"), "film_id").limit(n).collect()
    new = patron.select("customer_id").join(seen, "customer_id", "left_anti").select(
        "customer_id", F.inline(F.array(*[
            F.struct(F.lit(row.film_id).alias("film_id"), F.lit(place).alias("rank"),
                     F.lit(0.0).alias("score")) for place, row in enumerate(favourites, 1)])))
    return known.unionByName(new)


def monthly_rental_forecast(rental: DataFrame, inventory: DataFrame, horizon: int = 3,
                            half_life: float = 6.0, trend_months: int = 12) -> DataFrame:
    """Rentals per store for the ``horizon`` months after the last month in the data.

    A store's level is its mean of rentals per day, in which a month weighs half as much as one
    ``half_life`` months later. It grows with the trend of the whole chain over the last
    ``trend_months`` months, as single stores are too noisy to tell theirs, and is multiplied by the
    days of the month. One row per month of the chain is collected for the trend.
    """
    month = F.trunc("rental_date", "month")
    monthly = (rental.select("inventory_id", month.alias("month"))
               .join(inventory.select("inventory_id", "store_id"), "inventory_id")
               .groupBy("store_id", "month").agg(F.count(F.lit(1)).alias("rentals"))
               .withColumn("per_day", F.col("rentals") / F.dayofmonth(F.last_day("month"))))
    chain = monthly.groupBy("month").agg(F.sum("per_day").alias("per_day")).orderBy("month").collect()
    last = chain[-1].month if chain else None
    ages = [12 * (last.year - row.month.year) + last.month - row.month.month for row in chain]
    weights = [0.5 ** (age / half_life) for age in ages]
    mean_age = sum(map(operator.mul, weights, ages)) / max(sum(weights), 1.0)
    growth = 0.0
    if len(chain) > 2:
        recent = [(-age, math.log(row.per_day)) for age, row in zip(ages, chain, strict=True)
                  if age < trend_months]
        growth = statistics.linear_regression(*zip(*recent, strict=True)).slope \
            if len(recent) > 2 else 0.0
    age = F.months_between(F.lit(last), "month")
    levels = monthly.groupBy("store_id").agg(
        (F.sum(F.col("per_day") * F.pow(F.lit(0.5), age / half_life)) / max(sum(weights), 1.0))
        .alias("level"))
    ahead = levels.select("store_id", "level",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")) \
        .withColumn("month", F.add_months(F.lit(last), F.col("step")))
    expected = F.col("level") * F.exp(growth * (F.col("step") + mean_age))
    return ahead.select("store_id", month_key("month").alias("year_month"),
                        (expected * F.dayofmonth(F.last_day("month"))).alias("forecast_rentals"))
