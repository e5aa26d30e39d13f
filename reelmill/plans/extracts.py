"""A small, referentially consistent sample of the catalog and ratings for test runs.

Row-level sampling would leave each user with only a few ratings. Users are sampled instead, by a hash
of their ID, so the ratings are filtered in a single scan with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, nullif, pmod, struct, xxhash64

from reelmill.operators.joins import lookup_join
from reelmill.sources.columns import validate_catalog, validate_ratings
from reelmill.sources.csv_files import LOSSLESS_CSV_OPTIONS, write_csv
from reelmill.sources.folders import join_path
from reelmill.sources.scratch import scratch_scope

CATALOG_FOLDER = "catalog_extract"
RATINGS_FOLDER = "ratings_extract"
DEFAULT_SAMPLE_FRACTION = 0.1
NUM_SAMPLE_BUCKETS = 1 << 40


def is_sampled(user_col: str, share: float, seed: int) -> Column:
    """Return a predicate that deterministically selects the fraction `share` of user IDs.

    Selection is independent of other rows, and a larger `share` selects a superset of the IDs.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be from 0 to 1, not {share}")
    bucket = pmod(xxhash64(lit(seed).cast("bigint"), user_col), NUM_SAMPLE_BUCKETS)
    return isnotnull(user_col) & (bucket < round(share * NUM_SAMPLE_BUCKETS))


def _to_csv_strings(df: DataFrame) -> DataFrame:
    """Cast every column to string and convert empty strings to null, matching CSV semantics."""
    columns = (
        col("`" + name.replace("`", "``") + "`").cast("string") for name in df.columns
    )
    return df.select([nullif(column, lit("")) for column in columns]).toDF(*df.columns)


def _write_and_read_csv(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return df.sparkSession.read.options(**LOSSLESS_CSV_OPTIONS).csv(
        path, df.schema, header=True
    )


def filter_rated_films(films_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Return the catalog rows referenced by at least one rating, preserving duplicates."""
    rated_ids_df = ratings_df.select(col("movieId").alias("id")).dropna().distinct()
    return lookup_join(
        films_df.select("id", struct("*").alias("row")), rated_ids_df, "id"
    ).select("row.*")


def write_extract(
    films_df: DataFrame,
    ratings_df: DataFrame,
    output_path: str,
    share: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite two CSV folders with the sampled users' films and ratings, and read both back.

    All rows of a sampled user are kept, including invalid values, duplicates and films missing from
    the catalog, so test runs see real data quality issues. Rows without a user are dropped. All columns
    are kept, and both inputs are validated before any write. The files use `LOSSLESS_CSV_OPTIONS`.
    """
    films_df = _to_csv_strings(validate_catalog(films_df))
    ratings_df = _to_csv_strings(validate_ratings(ratings_df))
    sample_df = ratings_df.filter(is_sampled("userId", share, seed))
    sample_df = _write_and_read_csv(sample_df, join_path(output_path, RATINGS_FOLDER))
    with scratch_scope(films_df.sparkSession):
        return (
            _write_and_read_csv(
                filter_rated_films(films_df, sample_df),
                join_path(output_path, CATALOG_FOLDER),
            ),
            sample_df,
        )
