"""Connected components using alternating large-star steps and partition-local contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Edges are stored as
(`high`, `low`) with `high > low`. A large-star step halves the length of every path. The paper's
small-star step, which connects all smaller neighbours of a node, is implemented by sorting edges by
`high` and contracting them in memory block by block, which also merges additional nodes. The edge count
never grows, and each block leaves a node one edge to a smaller neighbour, so no `high` is a hot key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from reelmill.operators.joins import lookup_join
from reelmill.sources.scratch import RollingCheckpoint

EDGES_PER_TASK = 1 << 20


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `parent` (the minimum smaller neighbour) and its degrees.

    `up` and `down` count the edges to larger and smaller neighbours respectively.
    """
    high_endpoint = struct(col("high").alias("node"), col("low").alias("below"))
    low_endpoint = struct(col("low").alias("node"), lit(None).alias("below"))
    return (
        edges.select(inline(array(high_endpoint, low_endpoint)))
        .groupBy("node")
        .agg(
            F.min("below").alias("parent"),
            count_if(col("below").isNull()).alias("up"),
            count("below").alias("down"),
        )
    )


def _contract_local_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Replace each block of edges in a partition with star graphs that preserve connectivity.

    The contracted edge of a block's last `high` node is carried over to the next block, which may
    contain more edges for that node.
    """
    block_size = max(edges_per_task, 1)

    def contract_block(block):
        """Run union-find: link each root to its smallest adjacent root and compress paths until stable."""
        endpoints = [batch.column(side) for batch in block for side in ("high", "low")]
        nodes = pc.unique(pa.chunked_array(endpoints)).sort()
        high, low = (
            pc.index_in(pa.chunked_array(endpoints[side::2]), nodes).to_numpy()
            for side in (0, 1)
        )
        root = np.arange(len(nodes))
        while (root[high] != root[low]).any():
            np.minimum.at(
                root,
                np.maximum(root[high], root[low]),
                np.minimum(root[high], root[low]),
            )
            while (root != root[root]).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"high": nodes.take(leaves), "low": nodes.take(root[leaves])}
        )

    def contract_partition(batches):
        block, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, len(batch), block_size):
                chunk = batch.slice(start, block_size)
                if buffered_rows + len(chunk) > block_size:
                    contracted = contract_block(block)
                    carryover_mask = pc.equal(contracted["high"], block[-1]["high"][-1])
                    yield contracted.filter(pc.invert(carryover_mask))
                    block = [contracted.filter(carryover_mask)]
                    buffered_rows = 0
                block.append(chunk)
                buffered_rows += len(chunk)
        if block:
            yield contract_block(block)

    return edges.mapInArrow(contract_partition, edges.schema)


def _star_steps(edges: DataFrame, nodes: DataFrame, edges_per_task: int) -> DataFrame:
    """Link each node's larger neighbours to its parent (large-star), then connect its smaller ones."""
    centres_df = nodes.filter("up > 0").withColumnRenamed("node", "low")
    joined_df = lookup_join(edges, centres_df, "low", weight="up")
    relinked_df = joined_df.select("high", coalesce("parent", "low").alias("low"))
    return _contract_local_edges(
        relinked_df.repartition("high").sortWithinPartitions("high"), edges_per_task
    )


def connected_components(
    links: DataFrame, src_col: str, dst_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    Each task holds about `edges_per_task` edges in memory at a time.
    """
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    edges = RollingCheckpoint(
        links.filter(col(src_col) != col(dst_col)).select(*endpoints)
    )
    edges.advance(partial(_contract_local_edges, edges_per_task=edges_per_task))
    while True:
        degrees_df = _summarize_nodes(edges.state)
        # Converged when every component is a star: a node with a smaller neighbour has no other edge.
        if degrees_df.filter("down > 0 AND down + up > 1").isEmpty():
            return edges.state.toDF("node", "root")
        edges.advance(
            partial(_star_steps, nodes=degrees_df, edges_per_task=edges_per_task)
        )
