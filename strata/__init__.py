"""strata: layered (raw, history, report) employee-compensation pipelines on Apache Spark.

The package is organised as
  functions/  column-level business rules (names, pay, tenure, bands, validity checks)
  operators/  DataFrame-to-DataFrame building blocks (top-1 per key, merges, type-2 history, diffs)
  sources/    table and file I/O: typed tables, CSV landing objects, per-run versioned stores
  plans/      the jobs a data team runs, each a function of (spark, tables_root)
  streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["session", "schemas"]
