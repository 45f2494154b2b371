"""Find known licence texts by the digest of their canonical form.

Case, punctuation, white space, line breaks, titles, copyright lines and equivalent spellings do not
change a licence.
Texts are brought to one form without them and hashed; whole documents and whole lines are then
looked up among the digests of known licence texts.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.grouping import broadcast_if_small

# Spellings that licence matching treats as the same word, as (found, canonical).
SPELLINGS = (
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("artefact", "artifact"),
    ("authorisation", "authorization"), ("authorised", "authorized"), ("catalogue", "catalog"),
    ("centre", "center"), ("customisation", "customization"), ("emphasised", "emphasized"),
    ("favour", "favor"), ("favourite", "favorite"), ("fulfil", "fulfill"),
    ("fulfilment", "fulfillment"), ("initialise", "initialize"), ("judgement", "judgment"),
    ("labelling", "labeling"), ("labour", "labor"), ("licence", "license"),
    ("licenced", "licensed"), ("licences", "licenses"), ("maximise", "maximize"),
    ("modelled", "modeled"), ("modelling", "modeling"),
    ("offence", "offense"), ("optimise", "optimize"), ("organisation", "organization"),
    ("organise", "organize"), ("practise", "practice"), ("programme", "program"),
    ("realise", "realize"), ("recognise", "recognize"), ("signalling", "signaling"),
    ("sublicence", "sublicense"), ("utilisation", "utilization"), ("whilst", "while"),
    ("wilful", "willful"),
)

# Largest number of known texts that is sent to every executor; more are joined by a shuffle.
BROADCAST_TEXTS = 100_000


# What follows "copyright" where a licence speaks of it; in a copyright line, a holder or year does.
SPEAKS_OF_COPYRIGHT = (
    r"copyright[^\p{L}\p{N}(©]*(?:$|(?:also|and|are|disclaimer|doctrines?|holders?|if|in|interests?|"
    r"laws?|licen[sc]es?|like|line|notices?|of|on|or|owners?|ownership|patent|permission|"
    r"statements?|the (?:library|program|software)|those|to|treaty)\b)")
COPYRIGHT_LINE = (rf"^[^\p{{L}}\p{{N}}©(]*(?!{SPEAKS_OF_COPYRIGHT})"
                  r"(?:copyright\b|©|\(c\)\s*(?:copyright\b|\d{4})).*$")
# Lines that are only the title of a licence whose text does not name itself.
TITLE_LINE = (r"^(?:all rights reserved|(?:the )?(?:mit|expat|isc|zlib|zlib libpng|zero clause bsd|"
              r"(?:(?:new|modified|revised|simplified) )?bsd(?: zero clause| [0-3] clause)?|"
              r"[0-3] clause bsd)(?: new or revised| simplified)? licen[sc]e"
              r"(?: mit| isc| 0bsd| zlib)?)$")


def plain(line: Column) -> Column:
    """Lower-case words of a line with single spaces, without punctuation and "http(s)://"; empty
    for a line without letters or digits, or with only a title or a copyright."""
    line = F.regexp_replace(F.lower(line), COPYRIGHT_LINE, " ")
    form = F.trim(F.regexp_replace(line, r"https?://|[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(form, TITLE_LINE, "")


def plain_lines(text: Column) -> Column:
    """The plain form of each line of a text."""
    return F.transform(F.split(text, r"\r?\n"), plain)


def respelled(form: Column) -> Column:
    """A plain form with one spelling for words that have several."""
    # Words are set two spaces apart, so that each can be replaced with spaces of its own.
    words = F.concat(F.lit(" "), F.replace(form, F.lit(" "), F.lit("  ")), F.lit(" "))
    for found, same in SPELLINGS:
        words = F.replace(words, F.lit(f" {found} "), F.lit(f" {same} "))
    return words


def _shape(form: Column) -> list[Column]:
    """What no respelling changes: the first letter and the number of words."""
    return [F.left(form, F.lit(1)).alias("initial"),
            (F.length(form) - F.length(F.replace(form, F.lit(" ")))).alias("spaces")]


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licence texts and notices that come with the library, as (license_id, text).

    A text with an appendix after its terms is also there without it, as many files leave it out.
    """
    texts = resources.files(__package__).joinpath("license_texts.txt").read_text("utf-8")
    rows = [part.split("\n", 1) for part in texts.split("\n==== ")[1:]]
    end = "END OF TERMS AND CONDITIONS"
    rows += [(name, text[:text.index(end)] + end) for name, text in rows if end in text]
    return spark.createDataFrame([(name.strip(), text) for name, text in rows],
                                 "license_id string, text string")


def find_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Every known licence text that is a whole document, or a whole line of one.

    ``documents`` has doc_id and text, ``known`` license_id and text. Returns doc_id, license_id,
    whole_document and line (from 0; null for whole documents), one row for each place. Null texts
    and texts without letters or digits match nothing. Known texts that are equal in canonical
    form all match. A document that is one line is reported as a whole document only. Repeated
    rows are each scanned; other columns are ignored.
    """
    forms = known.select("license_id", F.array_join(F.filter(
        plain_lines(F.col("text")), lambda form: form != ""), " ").alias("form")) \
        .filter("form != ''")
    # Never null, so that no check for null makes Spark hash texts of other shapes as well.
    digest = F.coalesce(F.sha2(respelled(F.col("form")), 256), F.lit("")).alias("digest")
    digests = broadcast_if_small(forms.select("license_id", digest).distinct(), BROADCAST_TEXTS)
    shapes = broadcast_if_small(forms.select(*_shape(F.col("form"))).distinct(), BROADCAST_TEXTS)

    lines = documents.select("doc_id", plain_lines(F.col("text")).alias("lines"))
    # The form of a whole text is that of its lines together, so each is worked out once.
    filled = F.filter("lines", lambda form: form != "")
    units = lines.select("doc_id", "lines", filled.alias("filled")).select(
        "doc_id", F.posexplode(F.concat(
            F.array(F.array_join("filled", " ")),
            F.when(F.size("filled") > 1, F.col("lines")).otherwise(F.array()))).alias("at", "form"))
    # Only the few texts with the shape of a known one are respelled and hashed.
    known_shape = units.select("doc_id", "at", "form", *_shape(F.col("form"))) \
        .join(shapes, ["initial", "spaces"], "left_semi")
    found = known_shape.select("doc_id", "at", digest).join(digests, "digest")
    return found.select("doc_id", "license_id", (F.col("at") == 0).alias("whole_document"),
                        F.when(F.col("at") > 0, F.col("at") - 1).alias("line"))
