"""Parsers for catalog columns that contain JSON arrays of objects.

JSON strings may be single- or double-quoted. A single object is parsed as a one-element array, and
missing or wrongly typed fields become null. Malformed input, such as truncated text or an unquoted
`None`, makes the whole value null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, replace


def parse_list_cell(cell: Column | str, element_schema: str) -> Column:
    """Parse a cell into an array of structs with the given schema, e.g. 'id int, name string'."""
    return from_json(
        cell, f"array<struct<{element_schema}>>", {"allowSingleQuotes": "true"}
    )


def parse_genres(cell: Column | str = "genres") -> Column:
    return parse_list_cell(cell, "id int, name string")


def genre_names(cell: Column | str = "genres") -> Column:
    """Extract the array of genre names, with null for any element that has no name."""
    return parse_list_cell(cell, "name string").getField("name")


def parse_companies(cell: Column | str = "production_companies") -> Column:
    return parse_list_cell(cell, "id bigint, name string")


def collection_id(cell: Column | str = "belongs_to_collection") -> Column:
    """Extract the collection id, tolerating the `None` these cells often use for a missing image."""
    return from_json(replace(cell, lit("None"), lit("null")), "id bigint").getField(
        "id"
    )
