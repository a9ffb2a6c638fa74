"""Declared schemas of the sales tables and a reader that enforces them.

Reading with a declared schema (rather than inferring one from the files) keeps
every job's types stable, lets Spark skip schema discovery on large folders and
makes the streaming readers possible, since a file stream needs its schema up
front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)

def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])

ORDER_LINES_SCHEMA = _schema(
    ("row_id", LongType()),
    ("order_id", StringType()),
    ("order_date", StringType()),
    ("date_key", IntegerType()),
    ("contact_name", StringType()),
    ("country", StringType()),
    ("city", StringType()),
    ("region", StringType()),
    ("subregion", StringType()),
    ("customer_name", StringType()),
    ("customer_id", LongType()),
    ("industry", StringType()),
    ("segment", StringType()),
    ("product", StringType()),
    ("license", StringType()),
    ("sales", MONEY),
    ("quantity", IntegerType()),
    ("discount", DoubleType()),
    ("profit", MONEY),
    ("loaded_at", TimestampNTZType()),
    ("note", StringType()),
)

ACCOUNTS_SCHEMA = _schema(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("industry", StringType()),
    ("segment", StringType()),
    ("country", StringType()),
    ("region", StringType()),
    ("status", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

ACCOUNT_UPDATES_SCHEMA = _schema(
    ("change_id", LongType()),
    ("customer_id", LongType()),
    ("op", StringType()),
    ("changed_at", TimestampNTZType()),
    ("customer_name", StringType()),
    ("industry", StringType()),
    ("segment", StringType()),
    ("country", StringType()),
    ("region", StringType()),
)

CHURN_LABELS_SCHEMA = _schema(
    ("customer_id", LongType()),
    ("label_month", DateType()),
    ("cancelled", IntegerType()),
    ("recorded_at", TimestampNTZType()),
    ("reason", StringType()),
)

LABEL_SOURCES_SCHEMA = _schema(
    ("customer_id", LongType()),
    ("label_month", DateType()),
    ("recorded_at", TimestampNTZType()),
    ("source_kind", StringType()),
    ("source_name", StringType()),
    ("weight", IntegerType()),
)

PRODUCTS_SCHEMA = _schema(
    ("product_id", IntegerType()),
    ("product_name", StringType()),
    ("family", StringType()),
    ("license_model", StringType()),
    ("list_price", MONEY),
    ("launched_on", DateType()),
)

SCHEMAS: dict[str, StructType] = {
    "order_lines": ORDER_LINES_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "account_updates": ACCOUNT_UPDATES_SCHEMA,
    "churn_labels": CHURN_LABELS_SCHEMA,
    "label_sources": LABEL_SOURCES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
}

def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of one-Parquet-per-table exports."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"

def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a sales table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
