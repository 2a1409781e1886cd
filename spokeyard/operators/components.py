"""Connected components of a graph held as an edge table.

Alternating large-star and small-star steps: each vertex hangs its neighbours
on the smallest vertex it knows, first the larger neighbours, then the
smaller ones.  Every component becomes a star around its smallest vertex, in
about the logarithm of its diameter in rounds, and the edge table never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard.session import ensure_checkpoint_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over edges (high, low) with high > low."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))) if larger else edges
    both = both.toDF("at", "other")
    least = both.groupBy("at").agg(F.least("at", F.min("other")).alias("least"))
    hung = both.join(least, "at")
    if larger:
        # Neighbours above the vertex move to its smallest neighbour.
        moved = hung.where(F.col("other") > F.col("at")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        # The vertex and its smaller neighbours move to the smallest of them.
        moved = hung.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("at").alias("high"), F.col("least").alias("low"))
        )
    return moved.where(F.col("high") != F.col("low")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, label) for every vertex of the edges (src, dst): the smallest vertex of its component.

    Edges with a null end are ignored.  Runs until nothing changes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    known = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    stars = known.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct().checkpoint()
    digest = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).alias("digest")
    before = stars.agg(digest).first()
    while True:
        stars = _star(_star(stars, larger=True), larger=False).checkpoint()
        now = stars.agg(digest).first()
        if now == before:
            break
        before = now
    labels = stars.select(F.col("high").alias("id"), F.col("low").alias("label"))
    roots = known.select(F.explode(F.array("src", "dst")).alias("id")).distinct().join(labels, "id", "left_anti")
    return labels.unionByName(roots.select("id", F.col("id").alias("label")))
