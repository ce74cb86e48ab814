"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``node, component`` for every node of ``edges (a, b)``; ``component`` is its group's smallest node.

    Each task first replaces its own edges by stars. Then every node's larger
    neighbours move to its smallest neighbour, and its smaller ones likewise,
    until nothing changes, which takes a logarithmic number of rounds. Each round
    is two aggregations and joins, written to the shared folder. Self-loops keep
    lonely nodes; null ends are ignored. An empty table gives no rows.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a IS NOT NULL AND b IS NOT NULL")
    stars = saved(edges.mapInArrow(_stars, "a long, b long").distinct(), "components")
    before = None
    while (now := _checksum(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b >= a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Now a >= b on every row: each node and its smaller neighbours meet at the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).distinct())
        stars = saved(small.mapInArrow(_stars, "a long, b long").distinct(), "components")
    return stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def _checksum(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of each batch alone: a row from every node to its smallest one."""
    for batch in batches:
        ends = np.concatenate([batch.column("a").to_numpy(), batch.column("b").to_numpy()])
        nodes, ends = np.unique(ends, return_inverse=True)
        a, b = ends[:batch.num_rows], ends[batch.num_rows:]
        label = np.arange(len(nodes))
        while True:
            least = np.minimum(label[a], label[b])
            new = label.copy()
            for end in (a, b):
                np.minimum.at(new, end, least)
                np.minimum.at(new, label[end], least)
            new = new[new]
            if (new == label).all():
                break
            label = new
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], ["a", "b"])
