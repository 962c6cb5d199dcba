"""Price regions: the connected components of the graph of coupled countries.

Components are found by alternating the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). Even long chains converge in a few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from powermarket.sources.scratch import Scratch, create_application_scratch


def find_price_regions(countries: DataFrame, links: DataFrame) -> DataFrame:
    """Return each country's region, identified by its smallest country code, with the region size and node degree.

    ``links`` must contain each linked pair once, with ``country_a`` < ``country_b``.
    """
    scratch = create_application_scratch(links.sparkSession)
    edges = scratch.keep(
        links.select(col("country_a").alias("low"), col("country_b").alias("high"))
    )
    degrees = (
        _symmetrize_edges(edges)
        .groupBy(col("node").alias("country"))
        .agg(count("*").alias("n_links"))
    )
    roots = _find_connected_components(edges, scratch).select(
        col("high").alias("country"), col("low").alias("root")
    )

    members = (
        countries.join(roots, "country", "left")
        .join(degrees, "country", "left")
        .select("country", coalesce("root", "country").alias("group_id"), "n_links")
        .fillna(0)
    )
    sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        members.join(sizes, "group_id", "left")
        .fillna(1)
        .select("country", "group_id", "group_size", "n_links")
    )


def _find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Iterate until every edge connects a node to the smallest node of its component."""
    while True:
        edges = scratch.keep(_small_star(_large_star(edges)))
        if _has_converged(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("first"))
        .withColumnRenamed("high", "low")
    )
    return (
        edges.join(min_neighbours, "low", "left")
        .select(coalesce("first", "low").alias("low"), "high")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("first"))
    new_high = when(col("low") == col("first"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(col("first").alias("low"), new_high.alias("high"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("first"))
    )
    return nodes.filter((col("first") < col("node")) & (col("degree") > 1)).isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("low", "high")
        .union(edges.select("high", "low"))
        .toDF("node", "neighbour")
    )
