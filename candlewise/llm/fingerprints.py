"""Near duplicates by SimHash fingerprints that differ in few bits, found with BK-trees.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes
of its word shingles. Texts alike in most shingles differ in few bits.

Fingerprints are searched with BK-trees, where each node's children are keyed by
their Hamming distance to it. By the triangle inequality a search follows only
the edges within ``RADIUS`` of its own distance to the node. One tree over all
fingerprints would grow with the corpus, so there is a tree for each shard: a
fingerprint has ``PIECES`` pieces, and two that differ in ``RADIUS`` bits agree in
all but ``RADIUS`` pieces. Every choice of pieces that may differ gives a set of
shards, named by the bits of the other pieces, and any two linked fingerprints meet
in one of them. A shard can't hold more than 65,536 different fingerprints, however
many texts there are, and equal ones are a single entry. So no task gathers a large
group, and each tree goes only to where fingerprints can reach it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewise.llm.arrow_text import small_batches
from candlewise.llm.components import connected_components
from candlewise.llm.sorted_groups import portions, spread, whole_groups
from candlewise.sources.workspace import materialize

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
PIECES = 8
#: Bytes of a text whose words are in work at once.
SEGMENT = 1 << 20
#: Nodes that the searches in work at once can visit.
VISITS = 1 << 22
_GAP = re.compile(rb"[ \t-\r]")


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of ``text``, a segment at a time."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + SEGMENT)
        end = gap.start() if gap else len(text)
        yield text[at:end].lower().split()
        at = end


def fingerprint(text: str | None) -> int:
    """SimHash of a text's word shingles; of the whole sequence if it has fewer words, 0 without any."""
    ones, count, held = np.zeros(64, np.int64), 0, []

    def add(size: int) -> int:
        n = len(held) - size + 1
        joined = map(b" ".join, zip(*(held[k:n + k] for k in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), "<u8", n)
        ones[:] += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(n, 64).sum(axis=0, dtype=np.int64)
        return n

    for words in _word_lists((text or "").encode()):
        held += words
        if len(held) >= SHINGLE_WORDS:
            count += add(SHINGLE_WORDS)
            held = held[1 - SHINGLE_WORDS:]
    if held and not count:
        count = add(len(held))
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _fingerprints(batches):
    """Arrow function: doc_id, text to doc_id, fingerprint."""
    for batch in small_batches(batches, 1):
        found = np.fromiter((fingerprint(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


class BkForest:
    """A BK-tree over the ``points`` of each of many groups; ``group`` numbers them from 0 and is sorted."""

    def __init__(self, points: np.ndarray, group: np.ndarray):
        self.points = points
        self.root = np.searchsorted(group, group)
        parents, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        waiting = np.flatnonzero(self.root != np.arange(len(points)))
        parent = self.root[waiting]
        while len(waiting):
            # The first to come with a distance becomes the child there; the others go on below it.
            edge, first, at = np.unique(self._edge(parent, self._distance(waiting, parent)), return_index=True, return_inverse=True)
            parents.append(edge)
            children.append(waiting[first])
            below = np.ones(len(waiting), bool)
            below[first] = False
            parent, waiting = children[-1][at[below]], waiting[below]
        order = np.argsort(edges := np.concatenate(parents))
        self.edges, self.children = edges[order], np.concatenate(children)[order]

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.points[a] ^ self.points[b]).astype(np.int64)

    @staticmethod
    def _edge(node: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return node * 256 + distance

    def near(self, asking: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of the points ``asking`` and those of their own tree within ``radius`` that stand before them."""
        found, node = [], self.root[asking]
        while len(asking):
            distance = self._distance(asking, node)
            close = (distance <= radius) & (node < asking)
            found.append((asking[close], node[close]))
            low = np.searchsorted(self.edges, self._edge(node, np.maximum(distance - radius, 0)))
            high = np.searchsorted(self.edges, self._edge(node, distance + radius), "right")
            owner, edge = spread(low, high - low)
            asking, node = asking[owner], self.children[edge]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (asking, asking)


def _links(batches):
    """Arrow function: shard, point, sorted by shard, to links (a, b) between points within the radius."""
    for table in whole_groups(batches):
        shard, start, size = np.unique(table.column(0).to_numpy(), return_index=True, return_counts=True)
        shared = np.repeat(size > 1, size)
        points = table.column(1).to_numpy()[shared].view(np.uint64)
        size = size[size > 1]
        forest = BkForest(points, np.repeat(np.arange(len(size)), size))
        for lo, hi in portions(np.repeat(size, size), VISITS):
            a, b = forest.near(np.arange(lo, hi), RADIUS)
            yield pa.record_batch([pa.array(points[a].view(np.int64)), pa.array(points[b].view(np.int64))], ["a", "b"])


def _shards(points: DataFrame) -> DataFrame:
    """Each of ``points`` (point) under the name of every shard that it is in."""
    width = 64 // PIECES
    masks = []
    for loose in combinations(range(PIECES), RADIUS):
        mask = (1 << 64) - 1
        for piece in loose:
            mask ^= ((1 << width) - 1) << (piece * width)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    # Names are hashes. Should two shards share one, their tree is larger and finds the same links.
    names = F.array(*(F.xxhash64(F.lit(i), F.col("point").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    return points.select(F.explode(names).alias("shard"), "point")


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint and group of each of ``docs`` (doc_id, text): ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in ``RADIUS`` bits or
    fewer; ``component_id`` is the smallest doc_id reachable over links, the
    document's own included. Words are split at ASCII white space and compared
    with A-Z in lower case. Null and empty texts have the fingerprint zero and
    are linked like any other. Every row gives a row, repeated ones too. A row
    with a null doc_id links others but never names a group, so its
    ``component_id`` is null if no document with an id is in its group. Other
    columns are ignored.
    """
    signed = materialize(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _fingerprints, "doc_id bigint, fingerprint bigint"), "fingerprints")
    points = materialize(signed.groupBy(F.col("fingerprint").alias("point")).agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    links = materialize(_shards(points).repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _links, "a bigint, b bigint"), "fingerprint-links")
    groups = connected_components(points.select(F.col("point").alias("entry"), F.col("point").alias("component")), links)
    named = points.join(groups.withColumnRenamed("entry", "point"), "point")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(smallest, "component").select(F.col("point").alias("fingerprint"), "component_id")
    return signed.join(labels, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
