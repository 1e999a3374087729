"""Connected components of links between documents, found by repeated joins of the link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestat.plans.common import materialize


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of linked items; ``labels`` names each item's group by its smallest item."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, onward := labels[labels]):
            labels = onward


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the smallest node among them.

    First each node hands its larger neighbours to its smallest one, then its
    smaller neighbours; repeated, this turns every component into a star.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    larger = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
    low = larger.groupBy("a").agg(F.min("b").alias("low"))
    smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (smallest id reachable) of every linked id but the smallest of each component.

    ``links`` has two long columns ``a`` and ``b``.  Every round is written to
    the shared folder, so a lost executor costs one round at most, and the
    table never grows: it ends with one row per id.
    """
    spark = links.sparkSession
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = materialize(spark, links, "components"), None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = found
        links = materialize(spark, _towards_smallest(links), "components")
