"""Ready-to-run jobs. Each takes a SparkSession and the folder holding the
delivered tables (one parquet table per name), plus optional parameters, and
returns a DataFrame with the job's result. Jobs that write tables or streams
put them in a fresh folder under the application's shared folder unless a
target folder is given."""
