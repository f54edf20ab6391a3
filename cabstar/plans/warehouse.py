"""Loads of the taxi star schema: three facts and four dimensions.

Every load writes an external table of database ``TaxiServiceWarehouse``
under a warehouse root and publishes an application-wide view of the same
name. Yellow appends (a rerun adds the month again); green and for-hire
replace their table -- the write mode of a feed is a parameter.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.operators.projections import flatten_bases
from cabstar.operators.cleaning import conform_types
from cabstar.plans.facts import FILE_MONTH, fact_rows, fhv_fact, rejection_reason
from cabstar.schemas import DIMENSIONS, FHV, GREEN, METERED_COLUMN_TYPES, WAREHOUSE_DATABASE, YELLOW, Feed
from cabstar.sinks.catalog import (
    ensure_database,
    path_has_data,
    qualified,
    same_location,
    sink_external_append,
    sink_external_overwrite,
    view_global,
)


def _root(warehouse: str, relative: str) -> str:
    return f"{warehouse.rstrip('/')}/{relative}"


def ensure_warehouse(spark: SparkSession, warehouse: str, database: str = WAREHOUSE_DATABASE) -> None:
    ensure_database(spark, database, _root(warehouse, f"{database}.db"))


def load_fact(
    spark: SparkSession,
    raw: DataFrame,
    feed: Feed,
    month: str | None,
    warehouse: str,
    mode: str | None = None,
    database: str = WAREHOUSE_DATABASE,
) -> DataFrame:
    """Clean one month of a feed into its fact table and publish its view.

    Returns, for an append, the rows this call wrote; for an overwrite, the
    table's rows after the write.
    """
    ensure_warehouse(spark, warehouse, database)
    facts = fhv_fact(raw, month) if feed is FHV else fact_rows(raw, feed, month)
    path = _root(warehouse, feed.fact_path)
    mode = mode or feed.write_mode
    if mode == "append":
        added = sink_external_append(facts, database, feed.table, path)
        written = spark.read.parquet(*added) if added else spark.createDataFrame([], facts.schema)
        view_global(written, feed.table)
        return written
    sink_external_overwrite(facts, database, feed.table, path)
    table = spark.table(qualified(database, feed.table))
    view_global(table, feed.table)
    return table


def load_yellow_fact(spark: SparkSession, raw: DataFrame, month: str, warehouse: str) -> DataFrame:
    """Yellow trips of one month appended to FactYellowTaxiTripData."""
    return load_fact(spark, raw, YELLOW, month, warehouse)


def load_green_fact(spark: SparkSession, raw: DataFrame, month: str, warehouse: str) -> DataFrame:
    """Green trips of one month, replacing FactGreenTaxiTripData."""
    return load_fact(spark, raw, GREEN, month, warehouse)


def load_fhv_fact(spark: SparkSession, raw: DataFrame, month: str, warehouse: str) -> DataFrame:
    """For-hire trips of one month (all of its files), replacing FactFhvTaxiTripData."""
    return load_fact(spark, raw, FHV, month, warehouse)


def table_counts(spark: SparkSession, tables: list[str], database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """(table_name, row_count) of catalog tables, counted by Spark."""
    parts = [
        spark.table(qualified(database, t)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def value_counts(table: DataFrame, name: str) -> DataFrame:
    """Rows of ``table`` per column and distinct value, with values as text; NULL is a value."""
    cells = F.explode(
        F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in table.columns))
    )
    counts = table.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(F.lit(name).alias("table_name"), "column_name", "value", "row_count")


def column_profile(table: DataFrame, name: str, names: dict[str, str] | None = None) -> DataFrame:
    """Per column of ``table``: its type, rows, NULLs and distinct values. ``names`` renames types."""
    # Adding zero makes one value of 0.0 and -0.0.
    plain = table.select(*((F.col(f"`{c}`") + 0.0 if kind == "double" else F.col(f"`{c}`")).alias(c) for c, kind in table.dtypes))
    kinds = F.create_map(*(F.lit(x) for c, kind in table.dtypes for x in (c, (names or {}).get(kind, kind))))
    return value_counts(plain, name).groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("row_count")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    ).select("table_name", "column_name", kinds[F.col("column_name")].alias("data_type"), "row_count", "null_count", "distinct_count")


def load_facts(spark: SparkSession, raws: dict[str, DataFrame], month: str, warehouse: str) -> DataFrame:
    """The for-hire, green and yellow loads of one month, in that order."""
    for feed in (FHV, GREEN, YELLOW):
        load_fact(spark, raws[feed.name], feed, month, warehouse)
    return table_counts(spark, [FHV.table, GREEN.table, YELLOW.table])


AUDIT_TABLE = "FactLoadAudit"
AUDIT_PATH = "Audit/FactLoads.parquet"
_AUDIT = (
    "run_no bigint, table_name string, file_month string, loaded_at timestamp, input_rows bigint, "
    "rejected_rows bigint, duplicates_removed bigint, rows_written bigint, table_rows bigint"
)


def delivered_rows(raw: DataFrame, feed: Feed, months: Iterable[str]) -> dict[str, tuple[int, int]]:
    """Raw rows of each of ``months``, and how many of them a rule rejects, in one pass over ``raw``."""
    delivered = raw.where(F.col(FILE_MONTH).isin(*months))
    if feed.positive_columns:
        delivered = conform_types(delivered, METERED_COLUMN_TYPES)
    rejected = F.count_if(rejection_reason(feed).isNotNull())
    counts = {r[0]: (r[1], r[2]) for r in delivered.groupBy(FILE_MONTH).agg(F.count(F.lit(1)), rejected).collect()}
    return {month: counts.get(month, (0, 0)) for month in months}


def audited_load(
    spark: SparkSession, raw: DataFrame, feed: Feed, month: str, warehouse: str, delivered: tuple[int, int] | None = None
) -> DataFrame:
    """Load one month of a feed and add a row about the run to the audit table, which is returned.

    The table lies under the warehouse root and is only ever added to, so run numbers go on in
    a new process. Loads of one warehouse must follow one another. ``delivered`` has the month's counts
    of ``delivered_rows``, if several loads share them.
    """
    input_rows, rejected_rows = delivered or delivered_rows(raw, feed, [month])[month]
    written = load_fact(spark, raw, feed, month, warehouse).count()
    # A load that replaces the table returns all of it.
    held = written if feed.write_mode == "overwrite" else spark.table(qualified(WAREHOUSE_DATABASE, feed.table)).count()
    path = _root(warehouse, AUDIT_PATH)
    last = None
    if path_has_data(spark, path):
        last = spark.read.schema(_AUDIT).parquet(path).agg(F.max("run_no").alias("run_no"), F.max("loaded_at").alias("loaded_at")).first()
    row = spark.range(1).select(
        F.lit(last["run_no"] + 1 if last else 1).cast("long").alias("run_no"),
        F.lit(feed.table).alias("table_name"),
        F.lit(month).alias("file_month"),
        # A clock that was set back does not bring the runs out of order.
        F.greatest(F.current_timestamp(), F.lit(last["loaded_at"] if last else None).cast("timestamp")).alias("loaded_at"),
        F.lit(input_rows).cast("long").alias("input_rows"),
        F.lit(rejected_rows).cast("long").alias("rejected_rows"),
        F.lit(input_rows - rejected_rows - written).cast("long").alias("duplicates_removed"),
        F.lit(written).cast("long").alias("rows_written"),
        F.lit(held).cast("long").alias("table_rows"),
    )
    sink_external_append(row, WAREHOUSE_DATABASE, AUDIT_TABLE, path)
    return spark.table(qualified(WAREHOUSE_DATABASE, AUDIT_TABLE))


def dimension_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows of a dimension as they are stored: bases flattened, others as delivered."""
    if name == "fhv_bases":
        nested = "License Number" in df.columns
        return flatten_bases(df, nested_names=nested)
    if name == "payment_types":
        return df.select("PaymentTypeID", "PaymentType")
    if name == "rate_codes":
        return df.select("RateCodeID", "RateCode")
    return df


def load_dimension(spark: SparkSession, name: str, df: DataFrame, warehouse: str) -> DataFrame:
    """Reload one dimension in full (no filtering or key check) and publish its view."""
    ensure_warehouse(spark, warehouse)
    table, relative = DIMENSIONS[name]
    sink_external_overwrite(dimension_rows(name, df), WAREHOUSE_DATABASE, table, _root(warehouse, relative))
    stored = spark.table(qualified(WAREHOUSE_DATABASE, table))
    view_global(stored, table)
    return stored


def load_dimensions(spark: SparkSession, inputs: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Payment types, bases, rate codes and zones, in that order, each its own table."""
    order = ["payment_types", "fhv_bases", "rate_codes", "taxi_zones"]
    for name in order:
        load_dimension(spark, name, inputs[name], warehouse)
    return table_counts(spark, [DIMENSIONS[n][0] for n in order])


def load_warehouse(spark: SparkSession, inputs: dict[str, DataFrame], month: str, warehouse: str) -> DataFrame:
    """Entry job of the warehouse: all four dimensions, then the three facts of a month."""
    dims = load_dimensions(spark, inputs, warehouse)
    facts = load_facts(spark, inputs, month, warehouse)
    return dims.unionByName(facts)


def forget_table(spark: SparkSession, table: str, database: str = WAREHOUSE_DATABASE) -> None:
    """Remove a table's catalog entry only; an external table's files stay where they are."""
    if spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"DROP TABLE {qualified(database, table)}")


MONTHLY_SUFFIX = "ByLoadMonth"


def replace_fact_month(
    spark: SparkSession, raw: DataFrame, feed: Feed, month: str, warehouse: str, database: str = WAREHOUSE_DATABASE
) -> DataFrame:
    """Load one month of a feed into a fact table partitioned by load month.

    Only the partition of ``month`` is replaced (``INSERT OVERWRITE ...
    PARTITION``), so a rerun of a month is idempotent and other months stay.
    Partitioning is by the file month the rows were delivered in, never by
    pickup year and month, so stray pickups cannot replace another month.
    """
    ensure_warehouse(spark, warehouse, database)
    facts = fhv_fact(raw, month) if feed is FHV else fact_rows(raw, feed, month)
    table = f"{feed.table}{MONTHLY_SUFFIX}"
    name = qualified(database, table)
    path = monthly_fact_path(feed, warehouse)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in facts.schema.fields)
    if spark.catalog.tableExists(f"{database}.{table}") and not same_location(spark, name, path):
        forget_table(spark, table, database)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, LoadMonth STRING) USING parquet "
        f"PARTITIONED BY (LoadMonth) LOCATION '{path}'"
    )
    if path_has_data(spark, path):
        # A catalog that has just learned of the table does not know the months stored before.
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    view = f"__facts_{feed.name}_{month}"
    facts.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (LoadMonth = '{month}') SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    stored = spark.table(name)
    view_global(stored, table)
    return stored


def monthly_fact_path(feed: Feed, warehouse: str) -> str:
    return _root(warehouse, feed.fact_path.replace(".parquet", f"{MONTHLY_SUFFIX}.parquet"))


def stored_facts(spark: SparkSession, feed: Feed, warehouse: str, extra: list[str] | None = None) -> DataFrame:
    """Stored facts of all months of a feed; ``file_month`` is the only extra column they can have."""
    rows = spark.read.parquet(monthly_fact_path(feed, warehouse))
    rows = rows.withColumn("file_month", F.col("LoadMonth").cast("string")).drop("LoadMonth")
    return rows if extra else rows.drop("file_month")


def store_fact_history(
    spark: SparkSession, raw: DataFrame, feed: Feed, warehouse: str, database: str = WAREHOUSE_DATABASE
) -> DataFrame:
    """Clean every delivered month of a feed into its month-partitioned fact table at once.

    One de-duplication over all months (each month's rows compared within the
    month) and one write with dynamic partition overwrite: the months present
    in ``raw`` are replaced, other stored months stay. Reports can then scan
    the stored facts instead of cleaning the raw trips again.
    """
    ensure_warehouse(spark, warehouse, database)
    extra = ["file_month"]
    facts = fhv_fact(raw, None, extra) if feed is FHV else fact_rows(raw, feed, None, extra)
    # One task per month and slice writes each file, instead of every task one for each month.
    facts = facts.withColumnRenamed("file_month", "LoadMonth").hint("rebalance", F.col("LoadMonth"))
    table = f"{feed.table}{MONTHLY_SUFFIX}"
    name = qualified(database, table)
    path = monthly_fact_path(feed, warehouse)
    if spark.catalog.tableExists(f"{database}.{table}") and not same_location(spark, name, path):
        forget_table(spark, table, database)
    (
        facts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("LoadMonth")
        .parquet(path)
    )
    if not spark.catalog.tableExists(f"{database}.{table}"):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in facts.schema.fields if f.name != "LoadMonth")
        spark.sql(
            f"CREATE TABLE {name} ({columns}, LoadMonth STRING) USING parquet PARTITIONED BY (LoadMonth) LOCATION '{path}'"
        )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(f"{database}.{table}")
    stored = spark.table(name)
    view_global(stored, table)
    return stored
