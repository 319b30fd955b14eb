"""civicflow: Spark jobs for municipal operations records.

The package reports on code-enforcement cases, building-permit reviews, staff
activity and landed census responses. Everything is expressed as lazy
DataFrame plans over Spark's built-in functions so that Catalyst can push
filters into the Parquet scans and choose join strategies at run time.

Layout:
  sources/    table schemas, readers, census payload parsing and sinks
  functions/  column expressions (text folding, calendar and working days)
  operators/  reusable DataFrame -> DataFrame building blocks
  plans/      the reports and snapshot jobs, each callable as (spark, tables_dir)
  streaming/  Structured Streaming versions of the continuously maintained tables
"""

__version__ = "0.1.0"
