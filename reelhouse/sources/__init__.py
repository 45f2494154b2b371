"""Landed source tables: declared schemas, typed reads, ingestion."""
