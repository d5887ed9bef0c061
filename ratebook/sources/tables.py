"""Reading the input tables of a data folder.

A data folder holds one Parquet table per input (``offer_docs.parquet``,
``offer_index.parquet``, ``rate_cards.parquet``, ``intake_sheet.parquet``).
Offer documents and rate cards may also be JSON (one document per file, or
JSON Lines shards); both are always read under the declared schema and fail
on malformed input rather than flattening to nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratebook.schemas import (
    INTAKE_COLUMNS,
    INTAKE_SCHEMA,
    OFFER_DOC_SCHEMA,
    OFFER_INDEX_SCHEMA,
    RATE_CARD_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _read(
    spark: SparkSession, paths: str | list[str], schema: StructType, fmt: str, multi_line: bool
) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(*([paths] if isinstance(paths, str) else paths))
    if fmt == "json":
        return reader.option("mode", "FAILFAST").option("multiLine", multi_line).json(paths)
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'json'")


def offer_scan(
    spark: SparkSession, paths: str | list[str], fmt: str = "parquet", multi_line: bool = True
) -> DataFrame:
    """AWS offer documents (or shards of them) under the declared nested schema."""
    return _read(spark, paths, OFFER_DOC_SCHEMA, fmt, multi_line)


def offer_index_scan(
    spark: SparkSession, paths: str | list[str], fmt: str = "parquet", multi_line: bool = True
) -> DataFrame:
    """The AWS offer index under its declared schema."""
    return _read(spark, paths, OFFER_INDEX_SCHEMA, fmt, multi_line)


def ratecard_scan(
    spark: SparkSession, paths: str | list[str], fmt: str = "parquet", multi_line: bool = True
) -> DataFrame:
    """Azure rate cards (or shards of them) under the declared schema."""
    return _read(spark, paths, RATE_CARD_SCHEMA, fmt, multi_line)


def intake_table(spark: SparkSession, path: str) -> DataFrame:
    """The intake sheet stored as a Parquet table of eleven text columns."""
    return spark.read.schema(INTAKE_SCHEMA).parquet(path)


def intake_scan(spark: SparkSession, path: str) -> DataFrame:
    """The intake sheet as the user keeps it: CSV with a header row.

    Every cell is text and empty cells are NULL. Header names are mapped by
    position onto ratebook's snake_case names.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    if len(raw.columns) != len(INTAKE_COLUMNS):
        raise ValueError(
            f"intake sheet has {len(raw.columns)} columns, expected {len(INTAKE_COLUMNS)}"
        )
    return raw.toDF(*INTAKE_COLUMNS)


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def offer_docs(self) -> DataFrame:
        return offer_scan(self.spark, self.path("offer_docs"))

    def offer_index(self) -> DataFrame:
        return offer_index_scan(self.spark, self.path("offer_index"))

    def rate_cards(self) -> DataFrame:
        return ratecard_scan(self.spark, self.path("rate_cards"))

    def intake_sheet(self) -> DataFrame:
        return intake_table(self.spark, self.path("intake_sheet"))

    def location_map(self) -> DataFrame:
        """AWS locations with the Azure region to compare each with."""
        return self.spark.read.schema("aws_location string, azure_region string").parquet(self.path("location_map"))
