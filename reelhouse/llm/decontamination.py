"""Find benchmark items in documents, also with other numbers, names and units in them.

Numbers, units after numbers and capitalised words become typed placeholders. Words that commonly
open a sentence, such as "the" or "what", stay as they are; where a word stands makes no difference,
so an item gives the same template in any surroundings. Five-word windows of the templates are
hashed and joined with those of the benchmark. Where windows agree, the words behind the
placeholders are compared: within one occurrence, a value of the item must always stand for the same
value in the document. Windows that break this do not count. Windows of the plain lower-case words
are looked up as well, so that copies in other case are found; windows of placeholders alone, such
as five numbers, are looked up only as they are. All of it is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.grouping import broadcast_if_small
from reelhouse.session import stored

WINDOW = 5
BROADCAST_WINDOWS = 500_000
BROADCAST_DOCUMENTS = 100_000

# Private-use characters mark the type of a placeholder in front of its value.
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"
UNITS = ("kg|mg|g|lbs?|oz|tons?|km|cm|mm|m|mi|miles?|ft|feet|in|inch|inches|yards?|ml|l|liters?|"
         "litres?|gallons?|h|hrs?|hours?|min|minutes?|s|sec|seconds?|days?|weeks?|months?|years?|"
         "dollars?|euros?|cents?|percent|degrees?")

# Words that are no names when they begin with a capital: English, German, French and Spanish.
OPENERS = (
    "a about after all also although an and another any are as at because before both but by can "
    "could did do does during each either every few find for from had has have he her here his how "
    "however i if in into is it its let many more most my no not now of on once one or other our "
    "she should since so some such than that the their then there these they this those though "
    "through to under until was we were what when where whether which while who whom whose why "
    "will with would you your "
    "aber als am auch auf aus bei das dass dem den der des die dies diese dieser dieses du durch "
    "ein eine einem einen einer er es für hat ich ihr im ist jede jeder jedes kann mit nach nicht "
    "nun nur ob oder sein seine sie sind über um und von vor wann warum was welche welcher welches "
    "wenn wer wie wieviel wir wird wo zu zum zur "
    "au aux avec car ce cela ces cet cette chaque combien comme comment dans de depuis des donc du "
    "elle elles en est et il ils je la le les leur lorsque mais ne nous où par pour pourquoi quand "
    "que quel quelle quelles quels qui quoi sa selon ses si son sont sur tous tout un une vous "
    "al cada como con cuál cuándo cuántas cuántos cuánto del desde dónde el ella ellos entre es "
    "esa ese esta este están está hay las lo los más no nos para pero por porque qué quién se según "
    "ser sin sobre su sus también una unas uno unos y ya").split()


def marked(text: Column) -> Column:
    """A text in lower case, with a mark before each name, number and unit."""
    text = F.regexp_replace(text, r"\p{Lu}(?<![\p{L}\p{N}].)(?=\p{Ll})", f"{NAME}$0")
    text = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "")
    text = F.lower(F.regexp_replace(text, r"\d+", f" {NUMBER}$0 "))
    text = F.regexp_replace(
        text, rf"{NAME}({'|'.join(sorted(set(OPENERS)))})(?![\p{{L}}\p{{N}}])", "$1")
    return F.regexp_replace(text, rf"({NUMBER}\d+) +(?=(?:{UNITS})\b)", f"$1 {UNIT}")


def words(marked_text: Column) -> Column:
    """The words of a marked text, placeholders with their values."""
    return F.array_remove(F.split(marked_text, rf"[^\p{{L}}\p{{N}}{NAME}-{UNIT}]+"), "")


def template(marked_text: Column) -> Column:
    """The words of a marked text, with only the marks left of placeholders."""
    return words(F.regexp_replace(marked_text, rf"([{NAME}-{UNIT}])[\p{{L}}\p{{N}}]+", "$1"))


def plain(marked_text: Column) -> Column:
    """The words of a marked text without any marks, as many as its template has."""
    return words(F.translate(marked_text, NAME + NUMBER + UNIT, ""))


def runs(all_words: Column, length: int) -> Column:
    """A hash of each run of ``length`` words, none if there are fewer.

    Pass a plain column: every run reads it again.
    """
    hashes = F.transform(all_words, lambda word, i: F.xxhash64(
        word, *[F.get(all_words, i + k) for k in range(1, length)]))
    size = F.size(all_words)
    return F.when(size >= length, F.slice(hashes, 1, size - (length - 1))).otherwise(F.array())


def windows(all_words: Column) -> Column:
    """A hash of each run of five words; fewer words are one run, no words give none."""
    size = F.size(all_words)
    short = F.when(size > 0, F.array(F.xxhash64(all_words))).otherwise(F.array())
    return F.when(size >= WINDOW, runs(all_words, WINDOW)).otherwise(short)


def _placeholders(all_words: Column, at: Column) -> Column:
    """The placeholders among the five words from ``at``."""
    return F.filter(F.array(*[F.get(all_words, at + k) for k in range(WINDOW)]),
                    lambda w: w.rlike(f"^[{NAME}-{UNIT}]"))


def _forms(texts: DataFrame, key: str) -> DataFrame:
    """The words of each text with marks and values, as a template, and plain; and its ``key``, in a
    struct, which makes a null key equal to itself."""
    text = F.col("text")
    return texts.select(F.struct(key).alias(key), marked(text).alias("text")).select(
        key, words(text).alias("words"), template(text).alias("template"),
        plain(text).alias("plain"))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame,
                         share: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. A pair is returned, as
    doc_id, item_id and found_share, when the document holds at least ``share`` of the item's
    distinct windows, word for word in any case or with consistent placeholders. An item of fewer
    than five words is one window of its own length; inside a longer text it is found word for
    word only, as so short a template fits too much. Null texts and texts without words match
    nothing. Rows with equal ids count as one document or item, and so do all rows without an id.
    Other columns are ignored.
    """
    items = _forms(benchmark, "item_id").select(
        "item_id", "words", F.size("words").alias("n_words"),
        F.posexplode(F.arrays_zip(windows(F.col("template")).alias("window"),
                                  windows(F.col("plain")).alias("plain")))
        .alias("item_at", "keys"))
    items = stored(items.select(
        "item_id", "item_at", "n_words", F.col("keys.window").alias("window"),
        _placeholders(F.col("words"), F.col("item_at")).alias("item_values"),
        "keys.plain")
        .withColumn("key", F.explode(F.when(
            F.size("item_values") == F.least("n_words", F.lit(WINDOW)), F.array("plain"))
            .otherwise(F.array_distinct(F.array("window", "plain")))))
        .withColumn("verbatim", (F.col("key") != F.col("window")) | (F.size("item_values") == 0)),
        "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.count_distinct("window").alias("n_windows"))
    short = [row.n_words for row in
             items.filter(F.col("n_words") < WINDOW).select("n_words").distinct().collect()]

    def shares(found: DataFrame) -> DataFrame:
        return found.groupBy("doc_id", "item_id") \
            .agg(F.count_distinct("window").alias("n_found")).join(sizes, "item_id") \
            .withColumn("found_share", F.col("n_found") / F.col("n_windows")) \
            .filter(F.col("found_share") >= share)

    known = broadcast_if_small(items.select("item_id", "window", "key").distinct(),
                               BROADCAST_WINDOWS)
    forms = [windows(F.col("template")), windows(F.col("plain")),
             *[runs(F.col("plain"), length) for length in short]]
    seen = _forms(documents, "doc_id").select("doc_id", F.explode(F.concat(*forms)).alias("key")) \
        .join(known, "key")
    likely = stored(shares(seen).select("doc_id", "item_id"), "likely-items")

    # Only likely documents are read again for the values behind their placeholders.
    ids = broadcast_if_small(likely.select("doc_id").distinct(), BROADCAST_DOCUMENTS)
    chosen = documents.withColumn("doc_id", F.struct("doc_id")).join(ids, "doc_id", "left_semi")
    texts = _forms(chosen.select("doc_id.doc_id", "text"), "doc_id")
    # Each window takes its own values along; with all words of a long text it would not fit.
    places = [F.transform(form, lambda key, at: F.struct(
        at.alias("at"), key.alias("key"), _placeholders(F.col("words"), at).alias("values")))
        for form in forms]
    values = texts.select("doc_id", F.inline(F.concat(*places)))
    occurrence = ["doc_id", "item_id", "shift"]
    found = stored(values.join(items, "key").join(likely, ["doc_id", "item_id"], "left_semi")
                   .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"),
                           "window", "verbatim", "item_values", "values"), "benchmark-places")
    broken = found.filter(~F.col("verbatim")) \
        .select(*occurrence, F.explode(F.arrays_zip("item_values", "values")).alias("slot")) \
        .groupBy(*occurrence, F.col("slot.item_values").alias("value")) \
        .agg(F.count_distinct("slot.values").alias("meanings")).filter("meanings > 1") \
        .groupBy(*occurrence).agg(F.collect_set("value").alias("broken"))
    sound = found.join(broken, occurrence, "left").filter(
        F.col("verbatim") | ~F.coalesce(F.arrays_overlap("item_values", "broken"), F.lit(False)))
    return shares(sound).select("doc_id.doc_id", "item_id.item_id", "found_share")
