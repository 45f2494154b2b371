"""Co-star graph: connected groups of actors and degrees of separation.

Actors are linked through the films they share. Rather than emitting every pair of actors in a film
(quadratic in the cast), the graph is kept bipartite, actor to film, and labels or distances travel
actor -> film -> actor. Each round is one join and one grouped aggregate with map-side combining,
so a film with a huge cast is a single hot key that is pre-aggregated, never a pair explosion.
Rounds continue until nothing changes (bounded by the graph's diameter); each one is stored in the
session's checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, scratch_path, stored

ROWS_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph with the edges (src, dst).

    Returns for every ``node`` with an edge to another node its ``component``, the smallest node
    id it is connected to. Null ends and loops are ignored.

    Each round points every node to its smallest neighbour, follows the pointers to their ends by
    doubling, and merges the nodes that end at the same one. The number of nodes shrinks by a
    constant factor or more each time, so long chains take a logarithmic number of joins. Nodes
    with very many edges are reduced by map-side minima; no list of neighbours is collected.

    Rounds over few links are stored in few files, about one for each core: writing a file takes an
    executor a process of its own on some file systems, whatever the file holds.
    """
    checkpoint_dir(edges.sparkSession)
    cores = edges.sparkSession.sparkContext.defaultParallelism

    def kept(rows: DataFrame, most: int) -> DataFrame:
        return rows.coalesce(max(cores, -(-most // ROWS_PER_TASK))).checkpoint()

    low, high = F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    links = edges.filter("src != dst").select(low, high).distinct().checkpoint()
    labels = links.select(F.explode(F.array("low", "high")).alias("node")).distinct() \
        .withColumn("component", F.col("node"))
    all_links = n_links = links.count()
    while n_links:
        target = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("target"))
        target = kept(target, n_links)
        while True:
            onward = target.select(F.col("node").alias("target"), F.col("target").alias("next"))
            target = kept(target.join(onward, "target", "left").select(
                "node", F.coalesce("next", "target").alias("target"),
                F.col("next").isNotNull().alias("moved")), n_links)
            moved = not target.filter("moved").isEmpty()
            target = target.drop("moved")
            if not moved:
                break
        ends = [target.select(F.col("node").alias(side), F.col("target").alias(f"{side}_end"))
                for side in ("low", "high")]
        links = links.join(ends[0], "low", "left").join(ends[1], "high", "left").select(
            F.coalesce("low_end", "low").alias("src"), F.coalesce("high_end", "high").alias("dst"))
        links = kept(links.filter("src != dst").select(low, high).distinct(), n_links)
        n_links = links.count()
        labels = labels.join(target.withColumnRenamed("node", "component"), "component", "left")
        labels = kept(labels.select("node", F.coalesce("target", "component").alias("component")),
                      2 * all_links)
    return labels


def costar_components(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Per actor: ``component_id``, the smallest actor id among actors reachable through shared
    films (an actor in no film is alone). The film need not exist in the catalogue.

    A film links each of its actors with the smallest of them, which connects the cast without
    naming all pairs.
    """
    cast = film_actor.select("actor_id", "film_id").filter(
        F.col("actor_id").isNotNull() & F.col("film_id").isNotNull())
    first = cast.groupBy("film_id").agg(F.min("actor_id").alias("dst"))
    links = cast.join(first, "film_id").select(F.col("actor_id").alias("src"), "dst")
    labels = connected_components(links).withColumnRenamed("node", "actor_id")
    return (actor.select("actor_id").join(labels, "actor_id", "left")
            .select("actor_id", F.coalesce("component", "actor_id").alias("component_id")))


def most_prolific_actor(film_actor: DataFrame) -> DataFrame:
    """One row: the actor with the most distinct films, ties to the smaller id."""
    return (film_actor.filter(F.col("actor_id").isNotNull() & F.col("film_id").isNotNull())
            .groupBy("actor_id").agg(F.count_distinct("film_id").alias("films"))
            .orderBy(F.col("films").desc(), F.col("actor_id").asc())
            .limit(1).select("actor_id"))


def costar_distance(actor: DataFrame, film_actor: DataFrame,
                    source: int | None = None) -> DataFrame:
    """Per actor: least number of shared-film links from ``source`` (default: the most prolific
    actor); 0 for the source itself and NULL when unreachable.

    The search goes one link a round until it meets no new actors. Films and actors next to those of
    a round were met at most one round before, so each round looks back only that far, and writes
    only what is new.
    """
    spark = actor.sparkSession
    links = stored(film_actor.select("actor_id", "film_id").dropna().distinct(), "cast-links")
    if source is None:
        first = most_prolific_actor(links).collect()
        if not first:
            return actor.select("actor_id", F.lit(None).cast("int").alias("distance"))
        source = first[0]["actor_id"]
    levels, hop = scratch_path(spark, "costar-levels"), 0

    def write(actors: DataFrame) -> DataFrame:
        actors.write.parquet(f"{levels}/distance={hop}")
        return spark.read.schema("actor_id long").parquet(f"{levels}/distance={hop}")

    newest = write(spark.createDataFrame([(int(source),)], "actor_id long"))
    films = spark.createDataFrame([], "film_id long")
    while not newest.isEmpty():
        hop += 1
        films = stored(links.join(newest, "actor_id", "left_semi").select("film_id").distinct()
                       .join(films, "film_id", "left_anti"), "costar-films")
        newest = write(links.join(films, "film_id", "left_semi").select("actor_id").distinct()
                       .join(newest, "actor_id", "left_anti"))
    reached = spark.read.schema("actor_id long, distance int").parquet(levels)
    return actor.select("actor_id").join(reached, "actor_id", "left")
