"""cabstar: a PySpark library that turns raw taxi trip files, ride events and
delivered movie files into analysis-ready tables.

Layout:
  sources/    readers for delivered files, parquet tables and message streams
  functions/  column expressions (trip dates, durations, trip types, event decoding)
  operators/  DataFrame -> DataFrame building blocks (cleaning, de-duplication,
              top-k, graph iterations, sketches)
  sinks/      catalog and table writers (external/managed tables, views)
  plans/      batch pipelines: fact and dimension loads, reports, quality checks
  streaming/  Structured Streaming pipelines for the ride-event stream
  jobs/       ready-to-run jobs taking (spark, source_dir)
"""

__version__ = "0.1.0"
