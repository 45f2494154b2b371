"""Immutable table versions with an explicit publish step.

Parquet folders cannot be updated in place, so every job that changes a table writes a new version
folder and, only after everything it writes has succeeded, publishes it by writing a small marker
under ``_published``. Readers take the newest published version. A run that stops part way leaves
an unpublished folder that no reader sees, and the previously published version stays readable and
unchanged; a rerun simply writes and publishes a newer version. Nothing is deleted.

The marker may list the folders that make up each table. Tables stored by month have one folder per
month, so a version can keep the months of an earlier one and add only those that changed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Facts and rollups carry their month and are stored in one folder per month, named for it.
PARTITION_COLUMN = "year_month"
MONTH_FOLDER = "month"

Folders = dict[str, list[str]]
_MARKER = "version string, folders map<string, array<string>>"


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def mark_published(spark: SparkSession, base: str, version: str,
                   folders: Folders | None = None) -> None:
    """Publish ``version`` under ``base``: one tiny committed write, visible all at once.

    ``folders`` names the folders, below ``base``, of each table of the version.
    """
    (spark.createDataFrame([(version, folders or {})], _MARKER).coalesce(1)
     .write.mode("errorifexists").json(f"{base}/_published/{version}"))


def published_versions(spark: SparkSession, base: str) -> list[str]:
    """The published versions, oldest first, found by listing folders only."""
    return [path.rsplit("/", 1)[1] for path in committed_folders(spark, f"{base}/_published/*")]


def latest_version(spark: SparkSession, base: str) -> str | None:
    found = published_versions(spark, base)
    return found[-1] if found else None


def published_folders(spark: SparkSession, base: str, version: str) -> Folders:
    """The folders of each table of a version, as its marker lists them."""
    marker = spark.read.schema(_MARKER).json(f"{base}/_published/{version}").first()
    return marker["folders"] or {}


def write_months(df: DataFrame, path: str) -> None:
    """Write ``df`` (with ``year_month``) into a folder per month; large months are split."""
    (df.withColumn(MONTH_FOLDER, F.col(PARTITION_COLUMN)).hint("rebalance", MONTH_FOLDER)
     .write.mode("errorifexists").partitionBy(MONTH_FOLDER).parquet(path))


def month_folders(spark: SparkSession, base: str, folders: list[str]) -> dict[int | None, str]:
    """The folder of each month among ``folders``, which are months or hold them."""
    found = {}
    for folder in folders:
        inner = folder if f"/{MONTH_FOLDER}=" in folder else f"{folder}/{MONTH_FOLDER}=*"
        for path in matching(spark, f"{base}/{inner}"):
            month = path.rsplit("=", 1)[1]
            found[int(month) if month.lstrip("-").isdigit() else None] = \
                f"{inner.rsplit('/', 1)[0]}/{path.rsplit('/', 1)[1]}"
    return found


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match ``pattern``, sorted by path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return sorted(f.getPath().toString() for f in files.globStatus(path) or [])


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write was completed, by their ``_SUCCESS`` marker."""
    return [path.rsplit("/", 1)[0] for path in matching(spark, f"{pattern}/_SUCCESS")]


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether there is a Parquet table at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def publish_new_version(df: DataFrame, base: str, name: str,
                        partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` under ``base`` and publish it; returns the
    folder of the new version."""
    spark = df.sparkSession
    version = new_version()
    path = f"{base}/{version}/{name}"
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("errorifexists") \
            .partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    mark_published(spark, base, version)
    return path


def read_latest(spark: SparkSession, base: str, name: str) -> DataFrame:
    version = latest_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no published version under {base}")
    return spark.read.parquet(f"{base}/{version}/{name}")


def count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]
