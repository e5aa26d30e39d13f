"""Read and write named tables as folders of JSON Lines files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.sources.folders import join_path
from reelmill.sources.literals import empty_table
from reelmill.sources.parallel import run_concurrently


def get_table_folder(output_path: str, name: str) -> str:
    """Return the table's folder, rejecting names that aren't a direct child of `output_path`."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} can't be the name of an output folder")
    return join_path(output_path, name)


def write_json_folder(table: DataFrame, output_path: str, name: str) -> None:
    """Overwrite `output_path/name` with the table. Null fields are omitted from the JSON objects."""
    folder = get_table_folder(output_path, name)
    if table.columns:
        table.write.mode("overwrite").json(folder, ignoreNullFields=True)
    else:
        empty_table(table.sparkSession, "line string").write.mode("overwrite").json(
            folder
        )


def write_json_folders(tables: Mapping[str, DataFrame], output_path: str) -> None:
    """Write the tables concurrently, each to its own folder. Other folders are left untouched."""
    for name in tables:
        get_table_folder(output_path, name)
    run_concurrently(
        partial(write_json_folder, table, output_path, name)
        for name, table in tables.items()
    )


def read_json_folder(
    spark: SparkSession, output_path: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a table's JSON folder. The schema is required because all-null columns aren't written."""
    return spark.read.schema(schema).json(
        get_table_folder(output_path, name), mode="FAILFAST"
    )
