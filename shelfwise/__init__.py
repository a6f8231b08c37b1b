"""Retail sales and stock analytics on Spark.

The package turns raw retail extracts (two sales channels, weekly stock counts,
a source date dimension and repeated customer extracts) into a calendar,
daily and weekly sales facts joined to stock, a type-2 customer history and
the reports built on them. Every job is a composition of DataFrame
operations that Catalyst plans; nothing is collected to the driver except
single values such as a high-water mark.

Layout:
  functions/  column expressions (calendar parts, exact ratios, hashing)
  sources/    raw-table access, table writes and loaders (CSV, JDBC, copies)
  operators/  DataFrame -> DataFrame building blocks (staging, facts, history)
  plans/      runnable jobs: (spark, raw_dir) -> DataFrame, one per report
  streaming/  Structured Streaming versions of the daily fact and history
"""

__version__ = "0.1.0"
