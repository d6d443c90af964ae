"""Connected components for graphs of any size and diameter."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from epitally.storage import work_folder, write_and_read_back


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` to every `node` linked to another in `edges` (`node`, `neighbour`).

    A component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each node merges into the node with the lowest hash among itself and its
    neighbours, until no edges remain. Each iteration shrinks the graph by a constant fraction on
    average, so even a long chain takes O(log n) iterations.
    """
    work_dir = work_folder(edges.sparkSession, "components")
    mappings = []
    # Unlike a checkpoint, writing a table also resets the plan's size estimates. Their digit count
    # would otherwise multiply with every join until planning takes longer than execution.
    for iteration in count():
        edges = write_and_read_back(
            _symmetrize_edges(edges), f"{work_dir}/edges-{iteration}"
        )
        if edges.isEmpty():
            break
        candidates = edges.select(
            "node", explode(array("node", "neighbour")).alias("into")
        )
        representative = min_by("into", xxhash64(lit(iteration), "into")).alias(
            "component"
        )
        mapping = write_and_read_back(
            candidates.groupBy("node").agg(representative),
            f"{work_dir}/merge-{iteration}",
        )
        mappings.append(mapping)
        edges = _relabel(_relabel(edges, "node", mapping), "neighbour", mapping)

    components = edges.select("node", col("node").alias("component")).limit(0)
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge once in each direction, excluding self-loops."""
    forward = struct("node", "neighbour")
    backward = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    return non_loop_edges.select(inline(array(forward, backward))).distinct()


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their components, leaving unmatched nodes unchanged."""
    lookup = components.select(
        col("node").alias(column), col("component").alias("_merged")
    )
    relabelled = df.join(lookup, column, "left").withColumn(
        column, coalesce("_merged", column)
    )
    return relabelled.select(*df.columns)
