"""Licences named or quoted in documents, by ordered signature rules.

A text without any licence vocabulary is passed by. In the others a keyword
decides which signatures are tried. Where detections overlap, the more telling
one wins: a detection inside the interval of one with a higher priority is
suppressed, so "GPL version 3 or later" isn't also reported as plain GPL.
"""

from __future__ import annotations

import json
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewise.llm.license_rules import rules, vocabulary
from candlewise.llm.spans import bind, match_spans, running

#: Phrases that name a licence wherever their words follow one another, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOUND = "array<struct<start:int,end:int,label:string,priority:int>>"


def joined_words(text: Column) -> Column:
    """The runs of ASCII letters, digits and other characters, with single spaces between."""
    return F.trim(F.regexp_replace(text, _NOT_WORD, " "))


def _count_spaces(words: Column) -> Column:
    return (F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))).cast("bigint")


def _count_words(words: Column) -> Column:
    return F.when(words == "", 0).otherwise(_count_spaces(words) + 1).cast("bigint")


def _phrase_starts(words: Column) -> Column:
    """Phrases in ``words`` as array<struct<start, label>>; the start is the number of words, and so of spaces, before it."""
    def placed(phrase: str, label: str) -> Column:
        return F.transform(match_spans(words, F.lit(rf"(?<![^ ]){phrase}(?= |\z)"), measure=_count_spaces), lambda s: F.struct(
            s["start"].alias("start"), F.lit(label).alias("label")))
    return F.concat(*(placed(p, label) for p, label in PHRASES.items()))


def _detections(words: Column) -> Column:
    """Matches of all rules whose keyword stands in ``words``, without those that a stronger one contains."""
    table = F.from_json(F.lit(json.dumps([r._asdict() for r in rules()])),
                        "array<struct<label:string,keyword:string,pattern:string,priority:int>>")
    tried = F.filter(table, lambda r: F.contains(words, r["keyword"]) & F.regexp_like(words, r["pattern"]))
    found = F.flatten(F.transform(tried, lambda r: F.transform(match_spans(words, r["pattern"]), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), r["label"].alias("label"), r["priority"].alias("priority")))))
    return found


def _unsuppressed(found: Column) -> Column:
    """``found`` in order, without what lies inside a detection of higher priority, or inside a longer one of the same."""
    levels = F.sequence(F.lit(1), F.lit(max(r.priority for r in rules())))
    # Whatever can contain a detection stands before it in this order and has a greater rank.
    ordered = F.transform(F.array_sort(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("back"), (-d["priority"]).alias("weight"), d.alias("d")))), lambda o: o["d"])
    rank = lambda d: F.struct(d["end"], -d["start"], d["priority"])

    def kept(ds: Column) -> Column:
        # For each priority, the greatest rank so far of detections that have at least that priority.
        ranks = F.transform(ds, lambda d: F.transform(levels, lambda level: F.when(d["priority"] >= level, rank(d))))
        greatest = running(ranks, lambda a, b: F.zip_with(a, b, lambda x, y: F.greatest(x, y)))
        return F.transform(F.filter(F.arrays_zip(ds.alias("d"), greatest.alias("greatest")), lambda x: F.element_at(
            x["greatest"], x["d"]["priority"]) <= rank(x["d"])), lambda x: x["d"])

    return F.when(F.size(found) > 1, bind(ordered, kept)).otherwise(found)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licences in each of ``docs`` (doc_id, text): ``doc_id, n_words, phrases, detections``.

    ``phrases`` has the first word's place and the label of each of ``PHRASES``
    in the text. ``detections`` has start, end (code points of the joined words),
    label and priority of the signatures that remain after suppression. Both
    are empty where nothing is found, as in null and empty texts. Every row,
    repeated or not, gives one row; nothing is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    told = reduce(Column.__or__, (F.contains("lowered", F.lit(v)) for v in vocabulary()))
    read = docs.select("doc_id", joined_words(text).alias("words")).select("*", F.lower("words").alias("lowered")).select(
        "doc_id", _count_words(F.col("words")).alias("n_words"), F.when(told, F.translate("words", upper, lower)).alias("words"))
    phrases = F.when(F.contains("words", F.lit("license")), _phrase_starts(F.col("words")))
    found = F.when(F.col("words").isNotNull(), _detections(F.col("words")))
    none = F.array().cast("array<struct<start:bigint,label:string>>")
    return read.select("doc_id", "n_words", F.coalesce(phrases, none).alias("phrases"),
                       F.coalesce(found, F.array().cast(_FOUND)).alias("found")).select(
        "doc_id", "n_words", "phrases", _unsuppressed(F.col("found")).alias("detections"))
