"""Deduplicate texts, group them into connected components, and map the groups back to rows.

Each distinct text is a `node`. Group membership is a DataFrame of `node` and `root`, with one row for
every node that is not the root of its group.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from reelmill.llm.columns import text_digest, expand_row_struct, row_struct
from reelmill.operators.components import connected_components
from reelmill.operators.joins import lookup_join
from reelmill.sources.literals import empty_table


def deduplicate_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each distinct `text` with its `digest`, row count (`copies`), smallest `id` and `node` id.

    Node ids are not stable until the result is materialized.
    """
    text = coalesce(col(text_col).cast("string"), lit("")).alias("text")
    return (
        docs.select(col(id_col).alias("id"), text)
        .groupBy("text")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
        .withColumns(
            {"digest": text_digest("text"), "node": monotonically_increasing_id()}
        )
    )


def empty_groups(spark: SparkSession) -> DataFrame:
    return empty_table(spark, "node bigint, root bigint")


def merge_groups(roots: DataFrame, *edge_dfs: DataFrame) -> DataFrame:
    """Merge the groups connected by the materialized `edge_dfs`, which have node columns `one` and `other`."""
    new_edges = [df.select("one", "other") for df in edge_dfs if not df.isEmpty()]
    return (
        connected_components(reduce(DataFrame.union, new_edges, roots), "node", "root")
        if new_edges
        else roots
    )


def add_group_column(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a `group` column holding the id of each node's root."""
    return (
        nodes.join(roots, "node", "left")
        .withColumn("group", coalesce("root", "node"))
        .drop("root")
    )


def get_group_representatives(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each distinct text's `digest`, `copies` and `size`, and its group's representative as `first`."""
    sort_key = struct(isnull("id").alias("is_nameless"), "id", "digest").alias("own")
    members = add_group_column(texts, roots).select(
        "digest", "copies", "size", "group", sort_key
    )
    representatives = members.groupBy("group").agg(
        F.min("own").alias("first"), count("*").alias("texts")
    )
    joined = lookup_join(
        members,
        representatives.filter(col("texts") > 1),
        "group",
        "left",
        weight="texts",
    )
    return joined.select(
        "digest", "copies", "size", coalesce("first", "own").alias("first")
    )


def assign_component_ids(
    docs: DataFrame, representatives: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id`, given `get_group_representatives` for all rows."""
    doc_digests = docs.select(
        col(id_col).alias("id"), text_digest(text_col).alias("digest")
    )
    component_id = when(col("size") > 0, col("first.id")).otherwise(col("id"))
    return lookup_join(doc_digests, representatives, "digest", weight="copies").select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
    )


def keep_representative_rows(
    docs: DataFrame, representatives: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Keep the row with the smallest id in each group, plus all rows with null or blank text."""
    duplicate_digests = representatives.filter(
        col("digest") != col("first.digest")
    ).select("digest")
    has_words = coalesce(col(text_col).cast("string").rlike(r"[^ \t-\r]"), lit(False))
    min_id_row = min_by(row_struct(docs), struct(isnull(id_col), col(id_col))).alias(
        "row"
    )
    distinct_docs = (
        docs.filter(has_words)
        .groupBy(text_digest(text_col).alias("digest"))
        .agg(min_id_row)
    )
    deduplicated = expand_row_struct(
        distinct_docs.join(duplicate_digests, "digest", "left_anti"), "row", {}
    )
    return deduplicated.union(docs.filter(~has_words))
