"""Places of regular-expression matches as column expressions.

Texts such as licence lists and key dumps hold very many matches. All steps here
take time in proportion to the text and little more than that to its matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points of the blocks that a text is cut into before single places are looked up.
BLOCK = 1024


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array combined with all before it, as in a running sum.

    Adding to an array copies it, so this is done for blocks of about the square
    root of the array's size, and then for the blocks' last results.
    """
    def plain(items: Column) -> Column:
        return F.aggregate(F.slice(items, F.lit(2), F.size(items)), F.slice(items, 1, 1),
                           lambda done, x: F.array_append(done, combine(F.element_at(done, -1), x)))

    def joined(parts: Column, last: Column) -> Column:
        return F.flatten(F.transform(parts, lambda part, i: F.when(i == 0, part).otherwise(
            F.transform(part, lambda x: combine(F.element_at(last, i), x)))))

    def in_blocks(items: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(items))).cast("int")
        parts = F.transform(F.sequence(F.lit(1), F.size(items), width), lambda at: plain(F.slice(items, at, width)))
        return bind(parts, lambda p: bind(plain(F.transform(p, lambda part: F.element_at(part, -1))), lambda last: joined(p, last)))

    return bind(values, lambda items: F.when(F.size(items) > 1, in_blocks(items)).otherwise(items))


def match_spans(text: Column, pattern: Column, group: int = 0, measure: Callable[[Column], Column] = F.length) -> Column:
    """Leftmost, non-overlapping matches as array<struct<start, end, match, value, after>>.

    Offsets count code points, or what ``measure`` counts in a piece of text; the
    end is exclusive. ``value`` is the text of ``group`` and ``after`` the
    character between this match and the next, if any. The gaps between matches,
    which ``split`` returns, give the places that Spark's own functions leave
    out. The pattern must not match an empty string.
    """
    def placed(found: Column) -> Column:
        gaps, matches = found["gaps"], found["matches"]
        sizes = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, match: measure(gap) + measure(match))
        after = F.transform(F.slice(gaps, F.lit(2), F.size(matches)), lambda gap: F.substring(gap, 1, 1))
        together = F.arrays_zip(running(sizes, lambda a, b: a + b).alias("end"), matches.alias("match"),
                                found["values"].alias("value"), after.alias("after"))
        return F.transform(together, lambda s: F.struct(
            (s["end"] - measure(s["match"])).alias("start"), *(s[c].alias(c) for c in ("end", "match", "value", "after"))))

    return bind(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"),
                         F.regexp_extract_all(text, pattern, F.lit(group)).alias("values")), placed)


def pieces(text: Column, places: Column) -> Column:
    """The parts of ``text`` from ``start`` to ``end`` (exclusive, in code points) of each of ``places``."""
    def piece(blocks: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / BLOCK).cast("int"), F.floor((end - 1) / BLOCK).cast("int")
        touched = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.when(end > start, F.substring(touched, start % BLOCK + 1, end - start)).otherwise("")

    return bind(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)),
                lambda blocks: F.transform(places, lambda s: piece(blocks, s["start"], s["end"])))
