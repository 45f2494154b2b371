"""Keeping the film search copy in step with the film change feed, word search over it, and
upserts that stamp ``last_update`` only on real changes.

Change events carry before and after images: inserts (``I``) add a row, updates (``U``) overwrite
the row holding ``old_film_id`` and may move it to a new id, deletes (``D``) remove it. An update
counts only when the title, description or id really differs; comparisons ignore case and accents,
and a comparison with NULL never counts as a difference.

Inserts and deletes alone commute, so they are plain unions and anti joins. Updates must apply in
``seq`` order and can chain through id moves; where each row ends is found with joins over the
chains of moves, not by replaying events one at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import wall_clock_micros_utc
from ..functions.text import insensitive, word_tokens
from ..session import checkpoint_dir
from .graph import connected_components
from .running import running

FILM_TEXT_SCHEMA = "film_id long, title string, description string"


def film_text_from_film(film: DataFrame) -> DataFrame:
    """The search copy as the catalogue holds it: id, title and description per film."""
    return film.select("film_id", "title", "description")


def _differs(old: str, new: str, text: bool) -> F.Column:
    a, b = F.col(old), F.col(new)
    if text:
        a, b = insensitive(a), insensitive(b)
    return F.coalesce(a != b, F.lit(False))


def change_events(film_change: DataFrame) -> DataFrame:
    """Events with redeliveries removed and ``applies``: an insert or delete always applies; an
    update only when something really changed."""
    real_change = (_differs("old_title", "new_title", True)
                   | _differs("old_description", "new_description", True)
                   | _differs("old_film_id", "new_film_id", False))
    return (film_change.dropDuplicates(["seq"])
            .withColumn("applies", F.when(F.col("op") == "U", real_change)
                        .otherwise(F.col("op").isin("I", "D"))))


def film_text_insert(film_text: DataFrame, film_change: DataFrame) -> DataFrame:
    """Apply the insert events: add (new id, new title, new description) per insert."""
    inserts = (change_events(film_change).filter(F.col("op") == "I")
               .select(F.col("new_film_id").alias("film_id"), F.col("new_title").alias("title"),
                       F.col("new_description").alias("description")))
    return film_text.select("film_id", "title", "description").unionByName(inserts)


def film_text_delete(film_text: DataFrame, film_change: DataFrame) -> DataFrame:
    """Apply the delete events: remove the rows whose id a delete names."""
    gone = (change_events(film_change).filter(F.col("op") == "D")
            .select(F.col("old_film_id").alias("film_id")).distinct())
    return film_text.select("film_id", "title", "description").join(gone, "film_id", "left_anti")


def apply_film_changes(film_text: DataFrame, film_change: DataFrame,
                       ops: tuple[str, ...] = ("I", "U", "D")) -> DataFrame:
    """Apply the events of the given ops in ``seq`` order; events whose target row is absent do
    nothing.

    A row keeps its id until the next event that moves or deletes this id. Each move leads to the
    next move or deletion of the new id, so moves form chains, and the last event of a chain says
    where its rows end. Of the updates that leave the id alone, only the last one that a row sees
    at its final id counts.
    """
    checkpoint_dir(film_change.sparkSession)
    moves = (F.col("op") == "U") & ~F.col("old_film_id").eqNullSafe(F.col("new_film_id"))
    events = (change_events(film_change)
              .filter(F.col("op").isin(*ops) & F.col("applies")
                      & ((F.col("op") == "I") | F.col("old_film_id").isNotNull()))
              .select("seq", "op", "old_film_id", "new_film_id", F.col("new_title").alias("title"),
                      F.col("new_description").alias("description"), moves.alias("moves"))
              .checkpoint())

    exits = events.filter("moves OR op = 'D'").select(
        F.col("old_film_id").alias("film_id"), "seq", F.col("seq").alias("exit"))
    arrivals = events.filter("moves OR op = 'I'").select(
        F.col("new_film_id").alias("film_id"), "seq", "title", "description", "moves")
    later = (Window.partitionBy("film_id").orderBy(F.desc("seq"))
             .rowsBetween(Window.unboundedPreceding, -1))
    arrivals = (arrivals.unionByName(exits, allowMissingColumns=True)
                .withColumn("next_exit", F.min("exit").over(later))
                .filter(F.col("moves").isNotNull()).drop("exit"))

    chains = connected_components(
        arrivals.filter(F.col("moves") & F.col("next_exit").isNotNull())
        .select(F.col("seq").alias("src"), F.col("next_exit").alias("dst")))
    ends = (chains.join(chains.groupBy("component").agg(F.max("node").alias("end")), "component")
            .select(F.col("node").alias("next_exit"), "end"))

    first_exit = exits.groupBy("film_id").agg(F.min("exit").alias("next_exit"))
    rows = (film_text.select("film_id", "title", "description",
                             F.lit(None).cast("long").alias("seq"))
            .join(first_exit, "film_id", "left"))
    rows = rows.unionByName(arrivals.filter(~F.col("moves")).drop("moves"))
    moved = (rows.filter(F.col("next_exit").isNotNull()).select("next_exit")
             .join(ends, "next_exit", "left").select(F.coalesce("end", "next_exit").alias("seq"))
             .join(arrivals.filter("moves").drop("moves", "next_exit"), "seq"))
    placed = rows.filter(F.col("next_exit").isNull()).drop("next_exit").unionByName(moved)

    edits = (events.filter((F.col("op") == "U") & ~F.col("moves"))
             .groupBy(F.col("old_film_id").alias("film_id"))
             .agg(F.max(F.struct("seq", "title", "description")).alias("edit")))
    edited = F.col("edit").isNotNull() & (F.col("seq").isNull()
                                          | (F.col("edit.seq") > F.col("seq")))
    return placed.join(edits, "film_id", "left").select(
        "film_id", *[F.when(edited, F.col(f"edit.{c}")).otherwise(F.col(c)).alias(c)
                     for c in ("title", "description")])


def film_text_update(film_text: DataFrame, film_change: DataFrame) -> DataFrame:
    """Apply the update events in seq order, copying only real changes."""
    return apply_film_changes(film_text, film_change, ops=("U",))


EVENTS_AT_ONCE = 100_000
MICROS_PER_DAY = 86_400_000_000


def film_history(film: DataFrame, film_change: DataFrame) -> DataFrame:
    """Every version of each film's title and description: film_id, from_seq, title, description,
    valid_from and valid_to.

    A film of the catalogue begins with a version without from_seq and valid_from. An insert or
    update says what its new id holds from then on; a deletion, or an update that moves the film,
    ends its old id. A version lasts until the film ends or its text changes; case counts, NULL
    equals NULL, and resent values change nothing. valid_to is NULL while a version is current.
    """
    events = film_change.filter(F.col("op").isin("I", "U", "D")).dropDuplicates(["seq"])
    moved = (F.col("op") == "D") | (F.col("op") == "U") \
        & ~F.col("old_film_id").eqNullSafe(F.col("new_film_id"))
    arrives = F.when(F.col("op") != "D", F.struct(
        F.col("new_film_id").alias("film_id"), F.lit(True).alias("listed"),
        F.col("new_title").alias("title"), F.col("new_description").alias("description")))
    leaves = F.when(moved, F.struct(
        F.col("old_film_id").alias("film_id"), F.lit(False).alias("listed"),
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("description")))
    states = events.select("seq", "changed_at", F.explode(F.array(leaves, arrives)).alias("state")) \
        .select("state.*", "seq", "changed_at").filter(F.col("film_id").isNotNull())
    first = film.select("film_id", F.lit(True).alias("listed"), "title", "description",
                        F.lit(-1).cast("long").alias("seq"),
                        F.lit(None).cast("timestamp").alias("changed_at"))
    # Texts are long; a digest stands for them where only their equality matters.
    text = F.when(F.col("listed"), F.sha2(F.to_json(F.struct("title", "description"), {
        "ignoreNullFields": "false"}), 256)).otherwise(F.lit(""))
    states = first.unionByName(states).select(
        "*", F.struct("seq", text.alias("text")).alias("state"),
        F.floor(F.col("seq") / EVENTS_AT_ONCE).alias("_bucket"))
    states = running(states, ["film_id"], "_bucket", [F.col("seq")], "state", F.max, "was",
                     own=False)
    turns = states.filter(F.coalesce("was.text", F.lit("")) != F.col("state.text")).select(
        "film_id", "listed", "title", "description", "seq", "changed_at",
        (-F.col("_bucket")).alias("_bucket"), F.struct(-F.col("seq"), "changed_at").alias("turn"))
    turns = running(turns, ["film_id"], "_bucket", [F.desc("seq")], "turn", F.max, "next", own=False)
    return turns.filter("listed").select(
        "film_id", F.when(F.col("seq") >= 0, F.col("seq")).alias("from_seq"), "title",
        "description", F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"))


def rental_titles_when_rented(rental: DataFrame, inventory: DataFrame,
                              history: DataFrame) -> DataFrame:
    """Every rental of a known copy with the title its film had at that time: rental_id, film_id,
    title, from_seq and listed, whether the film existed then.

    ``history`` is that of :func:`film_history`; rental times are read as UTC. The version with the
    highest from_seq that had begun by then counts, also if it had ended. Versions and rentals of a
    film are one timeline, cut by days, so a film with very many rentals is many tasks.
    """
    versions = history.select(
        "film_id", F.coalesce(F.unix_micros("valid_from"), F.lit(-(1 << 62))).alias("at"),
        F.struct(F.coalesce("from_seq", F.lit(-1)).alias("seq"), "title",
                 F.unix_micros("valid_to").alias("until")).alias("version"))
    rentals = rental.select("rental_id", "inventory_id", "rental_date") \
        .join(inventory.select("inventory_id", "film_id"), "inventory_id") \
        .select("film_id", "rental_id", wall_clock_micros_utc("rental_date").alias("at"))
    line = versions.unionByName(rentals, allowMissingColumns=True) \
        .withColumn("_day", F.floor(F.col("at") / MICROS_PER_DAY))
    order = [F.col("at"), F.col("rental_id").asc_nulls_first()]
    found = running(line, ["film_id"], "_day", order, "version", F.max, "known")
    listed = F.col("known").isNotNull() & F.coalesce(F.col("known.until") > F.col("at"), F.lit(True))
    return found.filter(F.col("rental_id").isNotNull()).select(
        "rental_id", "film_id", F.col("known.title").alias("title"),
        F.when(F.col("known.seq") >= 0, F.col("known.seq")).alias("from_seq"),
        listed.alias("listed"))


def film_text_search(film_text: DataFrame, terms: list[str]) -> DataFrame:
    """Films whose title or description holds any of ``terms`` as a whole word, with the number
    of distinct terms matched. Matching is on lower-cased runs of letters and digits."""
    wanted = sorted({t.lower() for t in terms if t})
    if not wanted:
        return film_text.sparkSession.createDataFrame([], "film_id long, matched int")
    words = F.array_union(word_tokens("title"), word_tokens("description"))
    hits = F.size(F.array_intersect(words, F.array(*[F.lit(t) for t in wanted])))
    return (film_text.select("film_id", hits.cast("int").alias("matched"))
            .filter(F.col("matched") > 0))


def upsert_touching_last_update(table: DataFrame, batch: DataFrame, key: str,
                                now: dt.datetime, stamp: str = "last_update") -> DataFrame:
    """Merge ``batch`` into ``table`` by ``key``: batch values replace the row's values;
    ``stamp`` becomes ``now`` on new rows and on rows where any other column changed (NULL equals
    NULL), and keeps its old value otherwise, resends included."""
    cols = [c for c in table.columns if c not in (key, stamp)]
    old = table.select(key, *[F.col(c).alias(f"_old_{c}") for c in cols],
                       F.col(stamp).alias("_old_stamp"), F.lit(True).alias("_was"))
    new = batch.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols],
                       F.lit(True).alias("_in_batch"))
    merged = old.join(new, key, "full")
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))
    instant = now if now.tzinfo is not None else now.replace(tzinfo=dt.timezone.utc)
    now_lit = F.lit(instant)
    in_batch = F.col("_in_batch").isNotNull()
    values = [F.when(in_batch, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c)
              for c in cols]
    stamp_col = (F.when(F.col("_was").isNull(), now_lit)
                 .when(in_batch & changed, now_lit)
                 .otherwise(F.col("_old_stamp")))
    return merged.select(key, *values, stamp_col.cast(table.schema[stamp].dataType).alias(stamp))
