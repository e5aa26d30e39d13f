"""CSV I/O for catalog and ratings files with a common header, using Spark's CSV source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelmill.sources.columns import validate_catalog, validate_ratings

# RFC 4180: quotes inside a field are doubled and a quoted field may span lines. Spark can't split
# such a file across tasks; the `deliveries` module can.
STANDARD_CSV_OPTIONS = {"escape": '"', "multiLine": "true"}

# As above, but with LF as the only line separator, so carriage returns in fields are preserved.
LOSSLESS_CSV_OPTIONS = {**STANDARD_CSV_OPTIONS, "lineSep": "\n"}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files that include a header.

    When read back with `LOSSLESS_CSV_OPTIONS`, only empty strings are converted to null.
    """
    df.write.options(
        **LOSSLESS_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path, mode="overwrite", header=True)


def read_csv(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files with a header, loading all columns as strings and empty fields as null.

    A header mismatch between files fails the read, whereas Spark's default would silently map
    fields by position. Use `deliveries` to parse each file with its own header.
    """
    return spark.read.options(**{"enforceSchema": "false", **(options or {})}).csv(
        str(path), header=True, inferSchema=False
    )


def read_catalog(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    return validate_catalog(read_csv(spark, path, options), f"catalog {path}")


def read_ratings(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    return validate_ratings(read_csv(spark, path, options), f"ratings {path}")
