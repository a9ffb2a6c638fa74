"""Cohort, churn and lifetime-value analytics as lazy Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   - declared schemas and readers for the sales tables.
* ``functions`` - column expressions shared by every job (sale-date parsing,
  month arithmetic, name normalisation).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks, one module per
  analytic area (preparation, enrichment, churn, lifetime value, cohorts,
  accounts, data quality, revenue, approximate answers, models).
* ``plans``     - runnable jobs taking ``(spark, tables_dir)``; they read the
  tables, call the operators and write results where a job owns a table.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
