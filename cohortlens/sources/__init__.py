"""Declared schemas and readers for the sales tables."""

from cohortlens.sources.tables import (
    ACCOUNT_UPDATES_SCHEMA,
    ACCOUNTS_SCHEMA,
    CHURN_LABELS_SCHEMA,
    LABEL_SOURCES_SCHEMA,
    ORDER_LINES_SCHEMA,
    PRODUCTS_SCHEMA,
    SCHEMAS,
    read_table,
    table_path,
)

__all__ = [
    "ACCOUNTS_SCHEMA",
    "ACCOUNT_UPDATES_SCHEMA",
    "CHURN_LABELS_SCHEMA",
    "LABEL_SOURCES_SCHEMA",
    "ORDER_LINES_SCHEMA",
    "PRODUCTS_SCHEMA",
    "SCHEMAS",
    "read_table",
    "table_path",
]
