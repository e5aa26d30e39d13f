"""Helpers for comparing Spark results with expected rows and with SQL definitions."""

import math
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from reelmill.definitions import TERMS_SQL

TABLES = (
    "films",
    "ratings",
    "rating_feed",
    "film_changes",
    "film_file_lines",
    "rating_file_lines",
)

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DECIMAL(38,0)": "decimal(38,0)",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC to match DuckDB."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    return [tuple(map(normalize, row)) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that `df` has exactly the expected rows in any order, comparing doubles to nine digits."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} is not {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as the result of the SQL query."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        schema = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ]
        assert df.dtypes == schema, f"{df.dtypes} is not {schema}"
        assert_rows_equal(df, result.fetchall())


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with the CTEs from `TERMS_SQL` in scope and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"WITH {TERMS_SQL}SELECT * FROM ({sql})").fetchall()


def max_shuffle_partition_share(df: DataFrame) -> float:
    """Execute `df` and return the largest partition's share of the bytes in its last large shuffle."""
    df.collect()
    leaves = (
        df._jdf.queryExecution().executedPlan().executedPlan().plan().collectLeaves()
    )
    stages = [leaves.apply(i) for i in range(leaves.size())]
    shuffles = [
        stage.mapStats().get()
        for stage in stages
        if stage.nodeName() == "ShuffleQueryStage"
    ]
    sizes = max((list(shuffle.bytesByPartitionId()) for shuffle in shuffles), key=sum)
    return max(sizes) / sum(sizes)
