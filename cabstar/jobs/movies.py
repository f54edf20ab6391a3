"""Movie file jobs: managed-table load, row checks and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstar.plans import movies as M
from cabstar.sources.tables import read_table


def load_movies(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the delivered movie file into managed table adb_sftp_source.Movies_DB."""
    return M.load_movies(spark, read_table(spark, source_dir, "movies"), warehouse)


LOAD_MOVIES_SQL = "SELECT movie, title, genres, year, Rating FROM movies"


def validate_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie rows that break basic data rules, once per distinct row and rule."""
    return M.validate_movies(read_table(spark, source_dir, "movies"))


VALIDATE_MOVIES_SQL = """WITH d AS (SELECT *, count(*) AS copies FROM movies GROUP BY ALL)
SELECT movie, 'repeated_row' AS issue, copies FROM d WHERE copies > 1
UNION ALL SELECT movie, 'missing_title', copies FROM d WHERE title IS NULL OR trim(title) = ''
UNION ALL SELECT movie, 'untrimmed_title', copies FROM d WHERE title <> trim(title)
UNION ALL SELECT movie, 'missing_year', copies FROM d WHERE year IS NULL
UNION ALL SELECT movie, 'year_out_of_range', copies FROM d WHERE year < 1888 OR year > 2030
UNION ALL SELECT movie, 'missing_rating', copies FROM d WHERE Rating IS NULL
UNION ALL SELECT movie, 'rating_out_of_range', copies FROM d WHERE Rating < 0.5 OR Rating > 5.0"""


def top_rated_movies_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best-rated movies of each release decade."""
    return M.top_rated_movies_by_decade(read_table(spark, source_dir, "movies"))


TOP_RATED_MOVIES_BY_DECADE_SQL = """SELECT decade, CAST(rank AS INTEGER) AS rank, movie, title, year, Rating FROM (
  SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, movie, title, year, Rating,
    row_number() OVER (PARTITION BY CAST(floor(year / 10) * 10 AS INTEGER) ORDER BY Rating DESC, movie) AS rank
  FROM (SELECT DISTINCT ON (movie) * FROM movies) WHERE year IS NOT NULL AND Rating IS NOT NULL)
WHERE rank <= 10"""


def movies_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct movies, mean rating and year span per genre."""
    return M.movies_by_genre(read_table(spark, source_dir, "movies"))


MOVIES_BY_GENRE_SQL = """WITH m AS (SELECT DISTINCT ON (movie) * FROM movies),
g AS (SELECT DISTINCT movie, Rating, year, trim(unnest(string_split(genres, '|'))) AS genre FROM m)
SELECT genre, count(*) AS movies, avg(Rating) AS avg_rating, min(year) AS first_year, max(year) AS last_year
FROM g WHERE genre <> '' AND genre <> '(no genres listed)' GROUP BY genre"""
