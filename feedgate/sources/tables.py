"""Readers for the input tables, each with an explicit schema.

A folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Explicit schemas keep a reader from inferring types from whatever data arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.schema import (
    FEED_CONTROL_SCHEMA,
    FEED_LANDING_SCHEMA,
    FEED_MANIFEST_SCHEMA,
    PRODUCT_LISTINGS_SCHEMA,
    RULE_BOOK_SCHEMA,
    SOURCE_PANEL_SCHEMA,
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def source_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean source: one row per date, store and product."""
    return read_table(spark, base_dir, "source_panel", SOURCE_PANEL_SCHEMA)


def feed_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer feed as landed: one row per CSV line received, fields as text."""
    return read_table(spark, base_dir, "feed_landing", FEED_LANDING_SCHEMA)


def feed_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The files the senders say they delivered."""
    return read_table(spark, base_dir, "feed_manifest", FEED_MANIFEST_SCHEMA)


def rule_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation rules as data."""
    return read_table(spark, base_dir, "rule_book", RULE_BOOK_SCHEMA)


def product_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which store lists which product, and when."""
    return read_table(spark, base_dir, "product_listings", PRODUCT_LISTINGS_SCHEMA)


def feed_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blocks of lines that each file was sent in."""
    return read_table(spark, base_dir, "feed_control", FEED_CONTROL_SCHEMA)
