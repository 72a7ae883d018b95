"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from logweir.operators.joins import hint_shuffle_join, skew_join
from logweir.workspace import iterate


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves have no row.

    The iteration count is roughly logarithmic in component size, regardless of diameter, and no iteration
    adds edges. A node's neighbours are only aggregated to their minimum, never collected into a list.
    """
    links = _deduplicate_links(
        edges.selectExpr(
            f"greatest({src_col}, {dst_col}) AS node",
            f"least({src_col}, {dst_col}) AS root",
        )
    )
    return iterate(
        links,
        lambda df: _deduplicate_links(_merge_roots(_compress_paths(df))),
        _is_star_forest,
    )


def _deduplicate_links(links: DataFrame) -> DataFrame:
    return links.filter("node != root").distinct()


def _min_roots(links: DataFrame) -> DataFrame:
    return hint_shuffle_join(links.groupBy("node").agg(F.min("root").alias("lowest")))


def _compress_paths(links: DataFrame) -> DataFrame:
    """If a link's root has roots of its own, redirect the link to the smallest of them."""
    parent_roots = _min_roots(links).withColumnRenamed("node", "root")
    return (
        skew_join(links, parent_roots, "root", "left")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _merge_roots(links: DataFrame) -> DataFrame:
    """If a node has multiple roots, keep the smallest and link the other roots to it."""
    return skew_join(links, _min_roots(links), "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
