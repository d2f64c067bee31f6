"""marquee: daily cinema chart analytics as Spark DataFrame jobs.

The package turns saved article pages, grid pages, chart CSV lines and saved
film-catalog JSON into contract-checked chart tables, reconciles the two chart
sources, rebuilds missing Sundays from weekend totals, matches film titles,
maintains a star schema with type-2 history, and publishes per-film facts and
daily market KPIs.

Layout:

* ``sources``   - table readers, page snapshots, CSV/Parquet sinks, warehouse IO
* ``functions`` - column expressions (number/date cleaning, title keys,
  calendar, holidays) and the small per-row helpers (HTML tree, string scores)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - end-to-end jobs and named queries over a folder of tables
* ``streaming`` - Structured Streaming versions of the KPI and link jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
