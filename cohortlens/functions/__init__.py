"""Column expressions shared across jobs."""

from cohortlens.functions.dates import (
    SALE_DATE_TEXT_PATTERN,
    month_index,
    month_of,
    sale_date,
    strict_sale_date,
)

__all__ = [
    "SALE_DATE_TEXT_PATTERN",
    "month_index",
    "month_of",
    "sale_date",
    "strict_sale_date",
]
