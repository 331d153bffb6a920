"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.llm.scratch import Scratch


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links ``a[i] - b[i]``, and the smallest node that each one reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low, high = np.minimum(label[left], label[right]), np.maximum(label[left], label[right])
        if np.array_equal(low, high):
            return nodes, nodes[label]
        np.minimum.at(label, high, low)
        while not np.array_equal(label, jumped := label[label]):
            label = jumped


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by one link from each node to its smallest one."""
    for batch in batches:
        nodes, low = roots(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        keep = nodes != low
        yield pa.RecordBatch.from_arrays([pa.array(nodes[keep]), pa.array(low[keep])], names=["high", "low"])


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """``node``, ``component``: the smallest node reachable, for every node that has a link.

    ``links`` has two long columns without nulls; direction, repeats and self-links don't
    matter. Alternating star operations shorten all paths in a logarithmic number of
    rounds. A node with very many links is only ever reduced to its minimum, which
    aggregates before the shuffle, and joined back, which adaptive execution can split.
    """
    low, high = F.least("high", "low"), F.greatest("high", "low")
    edges = links.toDF("high", "low").where("high <> low").mapInArrow(_contract, "high long, low long")
    edges = scratch.save(edges.distinct(), f"{name}-0")
    state, turn = None, 0
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state = now
        # Link each node's larger neighbours to its smallest one ...
        both = edges.select("high", "low").union(edges.select("low", "high")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        # ... then its smaller neighbours and itself.
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("m").alias("low")), F.struct(F.col("low").alias("high"), F.col("m").alias("low")))).alias("e")
        )
        small = small.select("e.high", "e.low").where("high <> low").select(high.alias("high"), low.alias("low")).distinct()
        turn += 1
        edges = scratch.save(small, f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
