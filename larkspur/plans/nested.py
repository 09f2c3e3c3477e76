"""Nested-document jobs over a folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from larkspur.operators.nested import flatten_documents
from larkspur.sinks.tables import save_managed_table
from larkspur.sources.files import spread, table_path

DOCUMENTS = "nested_documents"


def flatten_to_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Flattens ``nested_documents`` and saves the result as a new managed table.

    Saving fails if the table exists; without a name a fresh one is used.
    """
    name = table or f"flat_documents_{uuid.uuid4().hex[:8]}"
    docs = spread(spark.read.parquet(table_path(tables_dir, DOCUMENTS)))
    save_managed_table(flatten_documents(docs), name)
    return spark.table(name)
