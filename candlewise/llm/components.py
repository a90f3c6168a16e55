"""Connected components of a link table: trees within tasks, then repeated joins across them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewise.sources.workspace import materialize

#: Links that a task holds at once (16 MB).
TASK_LINKS = 1 << 20


def _stars(table: pa.Table) -> pa.RecordBatch:
    """Links (a, b) as links from each entry to the smallest one that it reaches in ``table``."""
    a, b = (column.to_numpy() for column in table.columns)
    entries, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    top = np.arange(len(entries))
    a, b = at[:len(a)], at[len(a):]
    while len(a):
        np.minimum.at(top, np.maximum(top[a], top[b]), np.minimum(top[a], top[b]))
        while (top[top] != top).any():
            top = top[top]
        apart = top[a] != top[b]
        a, b = a[apart], b[apart]
    below = top != np.arange(len(entries))
    return pa.record_batch([pa.array(entries[below]), pa.array(entries[top[below]])], ["entry", "component"])


def _shorten(held_links: int):
    """Arrow function: the same components with fewer and shorter links, ``held_links`` at a time."""
    def run(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= held_links:
                yield _stars(pa.Table.from_batches(held))
                held, n = [], 0
        if held:
            yield _stars(pa.Table.from_batches(held))
    return run


def connected_components(groups: DataFrame, links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``groups`` (entry, component) after ``links`` (a, b) have joined some of them.

    A component is named by its smallest entry; to begin with, every entry is
    its own. Each task first replaces the links it reads, ``task_links`` at a
    time, by links to the smallest entry they lead to. Label rounds then join
    what different tasks found.
    """
    links = links.union(groups.where("entry <> component").select("entry", "component"))
    stars = materialize(links.mapInArrow(_shorten(task_links), "entry bigint, component bigint"), "link-stars")
    labels = _spread_labels(stars)
    return materialize(groups.select("entry").join(labels, "entry", "left").select(
        "entry", F.coalesce("component", "entry").alias("component")), "component-labels")


def _spread_labels(stars: DataFrame) -> DataFrame:
    """The smallest entry that each entry of ``stars`` (entry, component) reaches, found by joins.

    Each round gives every entry the smallest of its components and links its
    other components to that one. Then each component is replaced by its own, so
    chains halve. The rounds end when every entry has one component that has
    none itself.
    """
    while True:
        least = stars.groupBy("entry").agg(F.min("component").alias("least"))
        other = F.col("component") != F.col("least")
        moved = stars.join(least, "entry").select(
            F.when(other, F.col("component")).otherwise(F.col("entry")).alias("entry"), "least", other.alias("open"))
        further = least.toDF("least", "further")
        after = materialize(moved.join(further, "least", "left").groupBy(
            "entry", F.coalesce("further", "least").alias("component")).agg(
            F.max(F.col("open") | F.col("further").isNotNull()).alias("open")), "component-rounds")
        stars = after.select("entry", "component")
        if after.where("open").isEmpty():
            return stars
