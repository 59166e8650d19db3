"""Reading stored tables with declared schemas.

``read_table`` checks the file schema against the declared one before reading, so a
missing column raises instead of coming back as NULLs (``spark.read.schema`` alone
would silently fill it).  Checking the schema touches only Parquet footers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteospark.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a ``.parquet`` file or folder."""
    path = os.path.join(root, f"{name}.parquet")
    if os.path.exists(path) or "://" in root:
        return path
    return os.path.join(root, name)


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    # Parquet has one timestamp type without a zone; both read as declared.
    ts = (T.TimestampType, T.TimestampNTZType)
    return isinstance(declared, ts) and isinstance(stored, ts)


def read_declared(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; fail if a declared column is missing."""
    paths = [path] if isinstance(path, str) else list(path)
    stored = spark.read.parquet(*paths).schema
    found = {f.name: f.dataType for f in stored.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    wrong = [
        f"{f.name}: {found[f.name].simpleString()} instead of {f.dataType.simpleString()}"
        for f in schema.fields
        if f.name in found and not _compatible(f.dataType, found[f.name])
    ]
    if missing or wrong:
        raise SchemaMismatch(f"{paths}: missing {missing}; wrong types {wrong}")
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the stored tables (``locations``, ``observations``, ...) under ``root``."""
    return read_declared(spark, table_path(root, name), TABLES[name])
