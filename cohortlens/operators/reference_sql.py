"""Building blocks of the DuckDB reference SQL that the tests compare jobs against.

Each job module keeps the full SQL of what it computes beside its code; these
fragments are the parts they share.  They are plain SQL over tables registered
under their own names (``order_lines``, ``accounts``, ...).
"""

# Sale lines with the parsed sale date and its month: the order-date text is
# trimmed of spaces and must read as M/D/YYYY with a 4-digit year.
SALE_MONTHS_CTE = """
sale_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(order_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(trim(order_date), '%m/%d/%Y')::DATE END AS sale_date
    FROM order_lines
),
sale_months AS (
    SELECT *, date_trunc('month', sale_date)::DATE AS order_month FROM sale_lines
)"""


def month_gap_sql(later: str, earlier: str) -> str:
    """SQL for whole calendar months from ``earlier`` to ``later``."""
    return f"((year({later}) * 12 + month({later})) - (year({earlier}) * 12 + month({earlier})))::BIGINT"
