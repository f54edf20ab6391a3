"""The delivered movie file: load into a managed table, checks and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.operators.projections import project_movies
from cabstar.operators.ranking import top_k_per_group
from cabstar.schemas import MOVIE_COLUMNS, MOVIES_DATABASE, MOVIES_TABLE
from cabstar.sinks.catalog import ensure_managed_database, qualified, sink_managed_overwrite


def load_movies(spark: SparkSession, movies: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Keep five columns, unchanged, in managed table adb_sftp_source.Movies_DB.

    The table name is qualified, so the caller's current database stays as it is.
    ``warehouse`` is the folder of a database that the catalog doesn't know yet.
    """
    ensure_managed_database(spark, MOVIES_DATABASE, warehouse)
    sink_managed_overwrite(project_movies(movies, MOVIE_COLUMNS), MOVIES_DATABASE, MOVIES_TABLE)
    return spark.table(qualified(MOVIES_DATABASE, MOVIES_TABLE))


def validate_movies(movies: DataFrame) -> DataFrame:
    """One row per distinct movie row and rule it breaks, with how often the row occurs."""
    distinct_rows = movies.groupBy(*movies.columns).agg(F.count(F.lit(1)).alias("copies"))
    title = F.col("title")
    issues = F.array(
        F.when(F.col("copies") > 1, F.lit("repeated_row")),
        F.when(title.isNull() | (F.trim(title) == ""), F.lit("missing_title")),
        F.when(title != F.trim(title), F.lit("untrimmed_title")),
        F.when(F.col("year").isNull(), F.lit("missing_year")),
        F.when((F.col("year") < 1888) | (F.col("year") > 2030), F.lit("year_out_of_range")),
        F.when(F.col("Rating").isNull(), F.lit("missing_rating")),
        F.when((F.col("Rating") < 0.5) | (F.col("Rating") > 5.0), F.lit("rating_out_of_range")),
    )
    return (
        distinct_rows.select("movie", F.explode(issues).alias("issue"), "copies")
        .where(F.col("issue").isNotNull())
    )


def distinct_movies(movies: DataFrame) -> DataFrame:
    """One row per movie id (rows sharing an id are copies)."""
    return movies.dropDuplicates(["movie"])


def top_rated_movies_by_decade(movies: DataFrame, k: int = 10, salt_buckets: int = 16) -> DataFrame:
    """The k best-rated movies of each release decade (ties by smaller id)."""
    rated = distinct_movies(movies).where(F.col("year").isNotNull() & F.col("Rating").isNotNull())
    rated = rated.withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    top = top_k_per_group(
        rated, ["decade"], [F.col("Rating").desc(), F.col("movie").asc()], k, salt_cols=["movie"], salt_buckets=salt_buckets
    )
    return top.select("decade", F.col("rank").cast("int"), "movie", "title", "year", "Rating")


def movies_by_genre(movies: DataFrame) -> DataFrame:
    """Movies, mean rating and year span per genre of the '|'-separated genre list."""
    genres = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col("genres"), r"\|"), lambda g: F.trim(g)),
            lambda g: (g != F.lit("")) & (g != F.lit("(no genres listed)")),
        )
    )
    exploded = distinct_movies(movies).select("movie", "Rating", "year", F.explode(genres).alias("genre"))
    return exploded.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("Rating").alias("avg_rating"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
