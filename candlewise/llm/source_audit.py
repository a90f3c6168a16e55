"""How far each source's vocabulary is from its language's and from other sources'.

Texts are often copied, within a source and between sources. Each distinct text of a
language is read once, with the number of its copies in each source, and its terms
count that many times. Only texts that may have copies are moved to be grouped.

A group is a source within a language. Its share of a term is a smoothed whole
number out of ``SCALE``, so all arithmetic is exact. Most terms occur in few
groups, so two groups are compared sparsely: first as if no term occurred in both,
from how many terms each group has with each share, then corrected for the terms
that do.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewise.llm.arrow_text import small_batches
from candlewise.llm.bit_filter import is_marked, place, read_filter
from candlewise.llm.sorted_groups import portions, spread
from candlewise.sources.workspace import materialize

TERM = re.compile(r"[^\x00-\x60\x7B-\x7F]+")
#: A term is kept if so many documents of its language have it.
LEAST_DOCUMENTS = 3
SCALE = 1000**3
#: Terms listed for each group.
LISTED = 200
#: Different terms of groups that a task adds up before it hands them on.
HELD_TERMS = 1 << 19
#: Groups that are sent to every task, some megabytes.
SENT_GROUPS = 100_000
#: Pairs of groups with a common term that are in work at once.
HELD_PAIRS = 1 << 20
_GROUP = ["lang", "source"]


def _repeated(marks: np.ndarray):
    """Arrow function: text, lang, source, place to the rows whose place is marked, without it."""
    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(is_marked(marks, batch.column(3).to_numpy()))).select(["text", *_GROUP])
    return run


def _count_terms(texts: Iterable[tuple[str, str, list[dict]]]) -> Iterator[pa.RecordBatch]:
    """lang, source, term, documents, n of texts with language and copies (source, n)."""
    held, size = defaultdict(lambda: (Counter(), Counter())), 0

    def handed_on():
        for (lang, source), (documents, counts) in held.items():
            yield pa.record_batch([pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                                   pa.array(counts.keys(), pa.string()), pa.array((documents[t] for t in counts), pa.int64()),
                                   pa.array(counts.values(), pa.int64())], [*_GROUP, "term", "documents", "n"])

    for text, lang, copies in texts:
        terms = Counter(TERM.findall(text.encode().lower().decode()))
        for copy in copies:
            documents, counts = held[lang, copy["source"]]
            size -= len(counts)
            for term, n in terms.items():
                documents[term] += copy["n"]
                counts[term] += copy["n"] * n
            size += len(counts)
            if size > HELD_TERMS:
                yield from handed_on()
                held.clear()
                size = 0
    yield from handed_on()


def _count_grouped(batches):
    """Arrow function: text, lang, copies to counts."""
    return _count_terms(row for batch in small_batches(batches, 0) for row in zip(*(c.to_pylist() for c in batch.columns)))


def _count_single(marks: np.ndarray):
    """Arrow function: text, lang, source, place to counts of the rows whose place isn't marked."""
    def rows(batches):
        for batch in small_batches(batches, 0):
            batch = batch.filter(pa.array(~is_marked(marks, batch.column(3).to_numpy())))
            for text, lang, source in zip(*(c.to_pylist() for c in batch.columns[:3])):
                yield text, lang, [{"source": source, "n": 1}]
    return lambda batches: _count_terms(rows(batches))


def _share(n: Column, total: str = "total") -> Column:
    """A term's share in a group or language with ``total`` occurrences of ``kinds`` terms.

    The share times ``SCALE`` can exceed 64 bits before it is divided, so its digits are found by
    long division, three at a time.
    """
    whole = F.greatest(F.col(total) + F.col("kinds"), F.lit(1))
    share, rest = F.lit(0), n + 1
    for _ in range(3):
        share = share * 1000 + F.call_function("div", rest * 1000, whole)
        rest = rest * 1000 % whole
    return share + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _common_terms(batches):
    """Arrow function: lang, holders (source, p, rest) of terms to lang, source, item, value, added up for each pair.

    The values are what the terms' distances add to those of either group against the other at rest.
    """
    distance = lambda p, q: (p - q) ** 2 // q
    for batch in batches:
        lists = batch.column(1)
        size, of_list = pc.list_value_length(lists).to_numpy().astype(np.int64), lists.flatten()
        p, rest = (of_list.field(c).to_numpy() for c in ("p", "rest"))
        lang = batch.column(0).dictionary_encode()
        source = of_list.field("source").dictionary_encode()
        owner = np.repeat(np.arange(len(size)), size)
        group = lang.indices.to_numpy().astype(np.int64)[owner] * len(source.dictionary) + source.indices.to_numpy()
        names, group = np.unique(group, return_inverse=True)
        start = np.cumsum(size) - size
        for lo, hi in portions(size[owner], HELD_PAIRS):
            a, b = spread(start[owner[lo:hi]], size[owner[lo:hi]])
            a += lo
            a, b = a[a != b], b[a != b]
            value = distance(p[a], p[b]) - distance(p[a], rest[b]) - distance(rest[a], p[b]) + distance(rest[a], rest[b])
            pairs, at = np.unique(group[a] * len(names) + group[b], return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, at, value)
            one, other = names[pairs // len(names)], names[pairs % len(names)]
            named = lambda x: source.dictionary.take(pa.array(x % len(source.dictionary)))
            yield pa.record_batch([lang.dictionary.take(pa.array(one // len(source.dictionary))), named(one), named(other), pa.array(total)],
                                  [*_GROUP, "item", "value"])


def _pair_values(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of the distances of all terms for each two groups of a language: ``lang, source, item, value``."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("q0"))
    apart = lambda df: df.where("source <> item")
    sums = lambda df, value: df.groupBy(*_GROUP, "item").agg(F.sum(value).alias("value"))
    swapped = lambda df: df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    # No term occurs in either group: all kept terms are at rest, less those that do occur.
    idle = apart(groups.join(other.join(groups.select("lang", F.col("source").alias("item"), F.col("terms").alias("q_terms")), ["lang", "item"]), "lang"))
    idle = idle.select(*_GROUP, "item", ((F.col("kinds") - F.col("terms") - F.col("q_terms")) * _distance(F.col("rest"), F.col("q0"))).alias("value"))
    # Terms of one group against the other group at rest, by how many terms have each share.
    alike = shares.groupBy(*_GROUP, "p").agg(F.count("*").alias("terms"))
    one = apart(alike.join(other, "lang"))
    first = sums(one, F.col("terms") * _distance(F.col("p"), F.col("q0")))
    second = swapped(sums(one, F.col("terms") * _distance(F.col("q0"), F.col("p"))))
    # Terms of both groups, in place of what the sums above hold for them.
    holders = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "rest")).alias("holders")).where(F.size("holders") > 1)
    both = holders.select("lang", "holders").mapInArrow(_common_terms, "lang string, source string, item string, value bigint")
    return sums(idle.unionByName(first).unionByName(second).unionByName(both), "value")


def audit_sources(docs: DataFrame, listed: int = LISTED) -> DataFrame:
    """Divergence of the sources in each language of ``docs`` (text, lang, source).

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every other
    source of the language with the squared difference of both vocabularies,
    relative to the other's and summed over all kept terms. Part ``term`` has the
    ``listed`` terms that the source uses most beyond its language's share. Ranks run
    from 1 by falling value, then by item. Terms are runs of letters and of all
    characters beyond ASCII, with A-Z in lower case. Null texts, languages and
    sources count as empty ones. A source without terms is compared too; an empty
    table gives no rows. Repeated rows count each time. Other columns are ignored.
    """
    clean = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    placed = clean.select("text", *_GROUP, place("lang", "text").alias("place"))
    marks = read_filter(placed.groupBy("place").agg(F.count("*").alias("rows")).where(F.col("rows") > 1))
    copies = placed.mapInArrow(_repeated(marks), "text string, lang string, source string").groupBy("lang", "text", "source").agg(
        F.count("*").alias("n"))
    texts = copies.groupBy("lang", "text").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    kinds = "lang string, source string, term string, documents bigint, n bigint"
    found = texts.select("text", "lang", "copies").mapInArrow(_count_grouped, kinds).unionAll(placed.mapInArrow(_count_single(marks), kinds))
    # All counts of a term meet in one task, so its sum over the language needs no other shuffle and no join.
    counts = found.repartition("lang", "term").groupBy(*_GROUP, "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
    kept = materialize(counts.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("in_lang"), F.collect_list(F.struct("source", "n")).alias("held")).where(
        F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "kept-terms")
    used = kept.select("lang", "term", "in_lang", F.inline("held"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("in_lang").alias("lang_total"))
    sizes = used.groupBy(*_GROUP).agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    none = F.lit(0).cast("bigint")
    groups = materialize(clean.select(*_GROUP).distinct().join(langs, "lang", "left").join(sizes, _GROUP, "left").select(
        *_GROUP, *(F.coalesce(c, none).alias(c) for c in ("kinds", "terms", "total", "lang_total"))).withColumn("rest", _share(none)), "source-sizes")

    # A few sources are sent to all terms. With very many, Spark joins them and splits large groups.
    sent = F.broadcast(groups) if groups.count() <= SENT_GROUPS else groups
    shares = materialize(used.join(sent, _GROUP).select(
        *_GROUP, "term", _share(F.col("n")).alias("p"), _share(F.col("in_lang"), "lang_total").alias("q"), "rest"), "term-shares")
    pairs = _pair_values(shares.drop("q"), groups).select(*_GROUP, F.lit("pair").alias("part"), "item", "value")
    terms = shares.where("p > q").select(
        *_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= listed))
