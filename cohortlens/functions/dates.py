"""Sale-date parsing and month arithmetic.

Order dates arrive as text written month/day/year.  A date is accepted when the
text, with outer spaces removed, has a one- or two-digit month, a one- or
two-digit day and a four-digit year, and names a real calendar day.  Everything
runs as built-in Spark expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted order-date text after trimming: M/D/YYYY with 1-2 digit
# month and day and a 4-digit year.
SALE_DATE_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Spark datetime pattern that reads the accepted shape.
SALE_DATE_FORMAT = "M/d/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_date(text: Column | str) -> Column:
    """Parse order-date text leniently: NULL for missing, malformed or impossible dates.

    The regular expression guards the shape (Spark's parser alone would accept
    ``001/5/2020``); ``try_to_date`` rejects impossible days such as 2/30/2021.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(SALE_DATE_TEXT_PATTERN), F.try_to_date(t, SALE_DATE_FORMAT))


def strict_sale_date(text: Column | str) -> Column:
    """Parse order-date text strictly: NULL text gives NULL, any other bad text fails the job."""
    raw = _col(text)
    parsed = sale_date(raw)
    return (
        F.when(raw.isNull(), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("invalid order date text: '"), raw, F.lit("'"))).cast("date"))
    )


def is_valid_sale_date_text(text: Column | str) -> Column:
    """True when the trimmed text parses as an accepted sale date, False otherwise (also for NULL)."""
    return F.coalesce(sale_date(text).isNotNull(), F.lit(False))


def month_of(date: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(date), "month")


def month_number(date: Column | str) -> Column:
    """Months since year 0 as a whole number; differences give exact calendar-month gaps."""
    d = _col(date)
    return F.year(d).cast("long") * 12 + F.month(d).cast("long")


def month_index(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (NULL if either is NULL)."""
    return month_number(later) - month_number(earlier)
