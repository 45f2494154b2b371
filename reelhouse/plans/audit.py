"""One audit run over the landed source: key, reference and value-rule checks, written as
detailed findings plus a per-table summary under a new published version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import integrity as I
from ..sources.landing import read_source
from . import tables as T


def audit_source_integrity(spark: SparkSession, root: str, target_root: str) -> DataFrame:
    """Run the three audits, write ``unique``, ``references``, ``domains`` and ``summary`` and
    return the summary (one row per table and kind of check)."""
    stored = read_source(spark, root, dedupe=False).tables
    findings = {
        "unique": I.check_unique(stored),
        "references": I.check_references(stored),
        "domains": I.check_domains(stored),
    }
    version = T.new_version()
    base = f"{target_root}/{version}"
    for name, df in findings.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    written = {name: spark.read.parquet(f"{base}/{name}") for name in findings}
    summary = I.audit_summary(written["unique"], written["references"], written["domains"])
    summary.write.mode("errorifexists").parquet(f"{base}/summary")
    T.mark_published(spark, target_root, version)
    return spark.read.parquet(f"{base}/summary")
