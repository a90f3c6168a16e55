"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

A document is its set of distinct word shingles. Two documents are linked when
their sets' Jaccard similarity reaches the threshold, and documents linked
directly or through others form one group.

1. Each text gives a fingerprint of its whole set and a signature of
   ``COORDINATES`` minima. Texts with equal sets are one entry from here on.
2. Entries are posted under their coordinate values. Two sets at the threshold
   agree on fewer than ``MATCHES`` coordinates about once in a million pairs,
   so only pairs with that many agreements matter. Such a pair must share one
   of the ``COORDINATES - MATCHES + 1`` rarest values of both (prefix
   merging): the longest posting lists, those of very common phrases, are
   skipped. Sets of very different sizes can't be similar, so lists are kept
   apart by size class.
3. Within a list, entries are compared with one leader, not with each other.
   What a leader ties together needs no more pairs. Then only entries outside
   a list's largest group are compared with the rest. This gives loose groups
   of entries whose signatures agree; all links lie within them.
4. Only documents with company in their loose group are read again for their
   full shingle sets. Leaders tie together most of those that are links by their
   sets. Entries still outside a loose group's largest part are compared with
   all of the group in blocks of fixed size, which return links and not pairs.

No step gathers a group in one task: lists are joined, counted and reduced with
partial aggregation, and Spark splits skewed join partitions at run time.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewise.llm.arrow_text import mix, shingles, small_batches, text_words
from candlewise.llm.bit_filter import is_marked, place, read_filter
from candlewise.llm.components import connected_components
from candlewise.sources.workspace import materialize

COORDINATES = 40
MATCHES = 20
#: Times that lists choose a leader before the remaining pairs are compared.
LEADER_ROUNDS = 3
#: Entries on either side of a block that is compared by full sets.
BLOCK = 1024

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _signature(sets: list[np.ndarray]) -> np.ndarray:
    """Minima of each set under each hash function; the low bits name the coordinate."""
    out = np.empty((len(sets), COORDINATES), np.uint64)
    members = np.concatenate(sets)
    at = np.cumsum([0, *map(len, sets[:-1])])
    for k, seed in enumerate(_SEEDS):
        out[:, k] = np.minimum.reduceat((members ^ (seed >> np.uint64(7))) * seed, at)
    return (mix(out) & ~np.uint64(63)) | np.arange(COORDINATES, dtype=np.uint64)


def _sign(size: int):
    """Arrow function: doc_id, text to doc_id, n_shingles, fingerprint, signature."""
    def run(batches):
        for batch in small_batches(batches, 1):
            words, at = text_words(batch.column(1))
            sets = [np.unique(shingles(words[a:b], size)) for a, b in zip(at, at[1:])]
            full = [s for s in sets if len(s)]
            signed, group, held = [], [], 0
            for s in full:
                group.append(s)
                held += len(s)
                if held > 1 << 17:
                    signed.append(_signature(group))
                    group, held = [], 0
            if group:
                signed.append(_signature(group))
            values = np.concatenate(signed).view(np.int64).ravel() if signed else np.zeros(0, np.int64)
            ends = np.cumsum([0, *(COORDINATES * bool(len(s)) for s in sets)], dtype=np.int32)
            yield pa.record_batch([
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
            ], ["doc_id", "n_shingles", "fingerprint", "signature"])
    return run


def _shingle_sets(size: int, wanted: np.ndarray):
    """Arrow function: doc_id, text, place to the full shingle sets of the documents whose place is ``wanted``."""
    def run(batches):
        for batch in small_batches(batches, 1):
            batch = batch.filter(pa.array(is_marked(wanted, batch.column(2).to_numpy())))
            words, at = text_words(batch.column(1))
            sets = [np.unique(shingles(words[a:b], size)).view(np.int64) for a, b in zip(at, at[1:])]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(
                [np.zeros(0, np.int64), *sets])))], ["entry", "shingles"])
    return run


def _read_sets(texts: DataFrame, entries: DataFrame, size: int) -> DataFrame:
    """Full shingle sets of ``entries``. A filter of fixed size keeps nearly all other texts from being moved."""
    wanted = read_filter(entries.select(place("entry").alias("place")))
    read = texts.where("doc_id is not null").select("doc_id", "text", place("doc_id")).mapInArrow(
        _shingle_sets(size, wanted), "entry bigint, shingles array<bigint>")
    return materialize(read.join(entries, "entry", "left_semi").dropDuplicates(["entry"]), "shingle-sets")


def _postings(entries: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Prefix posting lists (token, entry), and the signatures of entries that can have a partner."""
    # Sizes of similar sets differ by one class at most, so each set also joins the next class. The margin is for rounding.
    size_class = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 1e-6))
    tokens = (entries.withColumn("class", F.explode(F.array(size_class, size_class + 1)))
              .select("entry", "class", F.explode("signature").alias("value"))
              .select("entry", "class", F.xxhash64("value", "class").alias("token")))
    lists = tokens.groupBy("token").agg(F.count("*").alias("length")).where("length > 1")
    shared = (tokens.join(lists, "token").groupBy("entry", "class")
              .agg(F.sort_array(F.collect_list(F.struct("length", "token"))).alias("shared"))
              .where(F.size("shared") >= MATCHES))
    # Values that no other entry has are the rarest: they take up the start of the prefix.
    prefix = F.slice("shared", 1, F.size("shared") - (MATCHES - 1))
    kept = materialize(shared.select("entry", prefix["token"].alias("prefix")), "shared-coordinates")
    signatures = entries.join(kept, "entry", "left_semi").select("entry", F.transform("signature", lambda value: F.hash(value)).alias("signature"))
    return kept.select("entry", F.explode("prefix").alias("token")), materialize(signatures, "short-signatures")


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with ``column`` of both entries."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("entry").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _agreeing(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs whose signatures agree on enough coordinates."""
    return _with_both(pairs, signatures, "signature").where(
        F.size(F.array_intersect("signature_a", "signature_b")) >= MATCHES).select("a", "b")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    total = F.size("shingles_a") + F.size("shingles_b") - common
    return _with_both(pairs, sets, "shingles").where(100 * common >= percent * total).select("a", "b")


def _leader_pairs(postings: DataFrame, groups: DataFrame, seed: int) -> DataFrame:
    """Each list's entries paired with its leader where no link joins them yet.

    At first all lists prefer the same leaders, which needs few pairs. Later each
    list draws its own, so an entry that misses one leader meets many others.
    """
    lists = postings.join(groups, "entry")
    order = F.xxhash64("entry", "token", F.lit(seed)) if seed else F.col("entry")
    leaders = lists.groupBy("token").agg(F.min(F.struct(order.alias("o"), "entry", "component")).alias("leader"))
    return (lists.join(leaders, "token").where("component <> leader.component")
            .select(F.least("entry", "leader.entry").alias("a"), F.greatest("entry", "leader.entry").alias("b"))
            .distinct())


def _remaining_pairs(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of a list's entries from different groups, without looking at pairs within its largest group."""
    lists = postings.join(groups, "entry")
    sizes = lists.groupBy("token", "component").agg(F.count("*").alias("n"))
    largest = (sizes.groupBy("token").agg(F.max(F.struct("n", "component"))["component"].alias("largest"),
                                          F.count("*").alias("groups")).where("groups > 1").drop("groups"))
    mixed = lists.join(largest, "token")
    outside = mixed.where("component <> largest").select(
        "token", F.col("entry").alias("x"), F.col("component").alias("of_x"))
    return (outside.join(mixed, "token")
            .where((F.col("component") != F.col("of_x")) & ((F.col("component") == F.col("largest"))
                                                            | (F.col("x") < F.col("entry"))))
            .select(F.least("x", "entry").alias("a"), F.greatest("x", "entry").alias("b")).distinct())


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after ``links`` joined some of them."""
    return connected_components(groups, materialize(links, "near-duplicate-links"))


def _tied(postings: DataFrame, entries: DataFrame, rounds: int, linked) -> DataFrame:
    """Components of ``entries`` after each list chose leaders; ``linked`` keeps the pairs (a, b) that are links."""
    groups = entries.select("entry", F.col("entry").alias("component"))
    for step in range(rounds):
        groups = _joined(groups, linked(_leader_pairs(postings, groups, step)))
    return groups


def _block_links(percent: int):
    """Arrow function for one block: links (a, b) from its outside entries to each other component."""
    def run(table: pa.Table) -> pa.Table:
        entry, component, outside = (table.column(c).to_numpy() for c in ("entry", "component", "outside"))
        lists = table.column("shingles").combine_chunks()
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        size = np.diff(bounds)
        _, shingle = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(entry)), size)
        inside = ~outside[owner]
        order = np.argsort(shingle[inside], kind="stable")
        holders = owner[inside][order]
        start = np.searchsorted(shingle[inside][order], np.arange(shingle.max(initial=0) + 2))
        links = []
        for x in np.flatnonzero(outside):
            own = shingle[bounds[x]:bounds[x + 1]]
            found = [holders[a:b] for a, b in zip(start[own].tolist(), start[own + 1].tolist()) if b > a]
            if found:
                common = np.bincount(np.concatenate(found), minlength=len(entry))
                alike = np.flatnonzero((common > 0) & (100 * common >= percent * (size + size[x] - common)) & (component != component[x]))
                links += [(entry[x], entry[alike[k]]) for k in np.unique(component[alike], return_index=True)[1]]
        a, b = zip(*links) if links else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _links_across(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the components of each loose group (entry, component, loose)."""
    sizes = groups.groupBy("loose", "component").agg(F.count("*").alias("n")).groupBy("loose").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("parts")).where("parts > 1")
    blocks = lambda n: F.floor(n / BLOCK).cast("int")
    members = groups.join(sizes, "loose").select(
        "loose", "component", "entry", (F.col("component") != F.col("largest.component")).alias("outside"),
        blocks(F.col("n")).alias("last"), blocks(F.col("n") - F.col("largest.n")).alias("last_outside"))
    place = lambda last: F.pmod(F.hash("entry"), last + 1)

    def cells(count: str, row, column, outside: bool):
        return F.transform(F.sequence(F.lit(0), F.col(count)), lambda i: F.struct(
            row(i).alias("row"), column(i).alias("column"), F.lit(outside).alias("outside")))

    compared = cells("last_outside", lambda i: i, lambda i: place(F.col("last")), False)
    asking = F.when(F.col("outside"), cells("last", lambda i: place(F.col("last_outside")), lambda i: i, True))
    spread = members.join(sets, "entry").withColumn("cell", F.explode(F.concat(compared, F.coalesce(asking, F.slice(compared, 1, 0)))))
    return spread.select("loose", "cell.row", "cell.column", "cell.outside", "entry", "component", "shingles").groupBy(
        "loose", "row", "column").applyInArrow(_block_links(percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group of near copies for each document of ``docs`` (doc_id, text).

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the shingle
    set, the smallest doc_id of the group and whether this is that document.
    Words are split at ASCII white space and A-Z compared in lower case. A text
    with fewer than ``shingle_words`` words is one shingle; a null text or one
    without words has none and is linked with nothing. Rows with one doc_id are
    the same document and get the same group. A null doc_id never names a
    group: such rows are kept only if nothing with an id equals them. Other
    columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    signed = materialize(texts.mapInArrow(
        _sign(shingle_words), "doc_id bigint, n_shingles bigint, fingerprint binary, signature array<bigint>"),
        "shingle-signatures")
    entries = materialize(signed.where("fingerprint is not null").groupBy("fingerprint").agg(
        F.min("doc_id").alias("entry"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")).where("entry is not null"),
        "distinct-shingle-sets")
    postings, signatures = _postings(entries, percent)
    agreeing = lambda pairs: _agreeing(pairs, signatures)
    loose = _tied(postings, signatures, LEADER_ROUNDS, agreeing)
    loose = _joined(loose, agreeing(_remaining_pairs(postings, loose))).withColumnRenamed("component", "loose")
    company = loose.groupBy("loose").agg(F.count("*").alias("n")).where("n > 1").select("loose")
    beside = materialize(signatures.join(loose.join(company, "loose"), "entry"), "possible-copies")

    sets = _read_sets(texts, beside.select("entry"), shingle_words)
    groups = _tied(postings.join(beside.select("entry"), "entry", "left_semi"), beside, 1,
                   lambda pairs: _similar(_agreeing(pairs, beside), sets, percent))
    groups = _joined(groups, _links_across(groups.join(beside.select("entry", "loose"), "entry"), sets, percent))
    labelled = entries.join(groups, "entry", "left").select(
        "fingerprint", F.coalesce("component", "entry").alias("component_id"))
    alone = F.when(F.col("fingerprint").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (signed.drop("signature").join(labelled, "fingerprint", "left")
            .select("doc_id", "n_shingles", alone.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
