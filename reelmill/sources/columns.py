"""Column definitions and required-column validation for the catalog and ratings inputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Full headers of the catalog and ratings files.
CATALOG_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "homepage",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "poster_path",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "status",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")

# Columns required to build the reports.
REQUIRED_CATALOG_COLUMNS = ("title", "id", "release_date", "genres")
REQUIRED_RATING_COLUMNS = ("rating", "movieId")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.source = source
        self.missing = sorted(missing)
        super().__init__(f"{source} lacks required columns: {', '.join(self.missing)}")


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Return `df`, or raise if a required column is missing. Case-sensitive; reads only the schema."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(source, missing)
    return df


def validate_catalog(films: DataFrame, source: str = "catalog") -> DataFrame:
    return require_columns(films, REQUIRED_CATALOG_COLUMNS, source)


def validate_ratings(ratings: DataFrame, source: str = "ratings") -> DataFrame:
    """Validate the required rating columns, adding a null `userId` column if it is absent."""
    require_columns(ratings, REQUIRED_RATING_COLUMNS, source)
    if "userId" in ratings.columns:
        return ratings
    return ratings.withColumn("userId", lit(None).cast("string"))
