"""Lexicon polarity of a text, as a JVM-side column expression.

Rules:

1. The lexicon is a table ``(word, kind, weight)``, unique by word; ``kind``
   is ``term``, ``modifier`` or ``negator``.
2. Tokens are the maximal runs of ``a-z`` in the lower-cased text, so
   ``isn't`` gives ``isn`` and ``t`` and a lexicon can negate contractions by
   listing ``t`` as a negator.
3. A term scores its weight. If the token before it is a modifier, the score
   is multiplied by the modifier's weight and clamped to [-1, 1].
4. If the token before the term, or before its modifier when there is one,
   is a negator, the score is multiplied by the negator's weight.
5. A text scores the mean over its terms, or 0.0 when it has none.

The lexicon is looked up through a literal map built from the lexicon table.
It is read to the driver only after its size is checked against
``MAX_LEXICON_WORDS``; a larger word list is scored by
:func:`candlewise.operators.sentiment.score_texts_by_join`, which joins the
tokens to the lexicon instead.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lexicon sent along with the expressions, a few megabytes.
MAX_LEXICON_WORDS = 100_000

# Spark looks keys up in a literal map by scanning it, so words are dealt by
# their hash to maps of about this size.
WORDS_PER_MAP = 8

TOKEN_PATTERN = "[a-z]+"


class LexiconTooLarge(ValueError):
    """The lexicon is too large to be inlined as a map."""


@dataclass(frozen=True)
class InlineLexicon:
    """A lexicon inlined into expressions: its words and ``word -> (kind, weight)`` maps by hash."""

    words: tuple[str, ...]
    maps: Column

    def entry(self, token: Column) -> Column:
        """The ``(kind, weight)`` of a token, or null.

        A test against a literal word list of more than a few entries is a
        hash-set probe; most tokens are not in the lexicon, so it runs first.
        """
        if not self.words:
            return F.lit(None).cast("struct<kind:string,weight:double>")
        return F.when(token.isin(*self.words), F.get(self.maps, F.pmod(F.hash(token), F.size(self.maps)))[token])


def lexicon_lookup(lexicon: DataFrame, max_words: int = MAX_LEXICON_WORDS) -> InlineLexicon:
    """The lexicon table inlined as literals, for scoring without a join.

    Reads at most ``max_words + 1`` rows; raises :class:`LexiconTooLarge` when
    the table holds more, so the caller can take the join path.
    """
    rows = (lexicon.select(F.lower("word").alias("word"), F.lower("kind").alias("kind"),
                           F.col("weight").cast("double").alias("weight"), F.hash(F.lower("word")).alias("hash"))
            .where(F.col("word").isNotNull() & F.col("kind").isNotNull() & F.col("weight").isNotNull())
            .limit(max_words + 1).collect())
    if len(rows) > max_words:
        raise LexiconTooLarge(f"lexicon has more than {max_words} words")
    if not rows:
        return InlineLexicon((), F.lit(None))
    count = len(rows) // WORDS_PER_MAP + 1
    maps: list[dict] = [{} for _ in range(count)]
    for r in rows:
        maps[r["hash"] % count][r["word"]] = {"kind": r["kind"], "weight": r["weight"]}
    # JSON keeps the plan small: it is one literal until Spark folds it into the maps.
    return InlineLexicon(tuple(r["word"] for r in rows), F.from_json(
        F.lit(json.dumps(maps)), "array<map<string,struct<kind:string,weight:double>>>"))


def tokens(text: Column) -> Column:
    """Maximal runs of a-z in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def polarity(text: Column, lookup: InlineLexicon) -> Column:
    """Mean term score of ``text`` under an inlined lexicon; 0.0 for no term.

    One left-to-right fold over the looked-up tokens carries the two tokens
    before the current one, so each token is looked up once and the text is
    walked once.
    """
    info = F.transform(tokens(F.coalesce(text, F.lit(""))), lookup.entry)
    entry = "struct<kind:string,weight:double>"
    init = F.struct(F.lit(None).cast(entry).alias("p1"), F.lit(None).cast(entry).alias("p2"),
                    F.lit(0.0).alias("total"), F.lit(0).alias("n"))

    def step(acc: Column, cur: Column) -> Column:
        p1, p2 = acc["p1"], acc["p2"]
        after_modifier = F.coalesce(p1["kind"] == "modifier", F.lit(False))
        base = F.when(after_modifier,
                      F.least(F.greatest(cur["weight"] * p1["weight"], F.lit(-1.0)), F.lit(1.0))
                      ).otherwise(cur["weight"])
        negator = F.when(after_modifier, p2).otherwise(p1)
        factor = F.when(F.coalesce(negator["kind"] == "negator", F.lit(False)), negator["weight"]) \
            .otherwise(F.lit(1.0))
        is_term = F.coalesce(cur["kind"] == "term", F.lit(False))
        return F.struct(cur.alias("p1"), p1.alias("p2"),
                        (acc["total"] + F.when(is_term, base * factor).otherwise(F.lit(0.0))).alias("total"),
                        (acc["n"] + F.when(is_term, F.lit(1)).otherwise(F.lit(0))).alias("n"))

    return F.aggregate(info, init, step,
                       lambda acc: F.when(acc["n"] > 0, acc["total"] / acc["n"]).otherwise(F.lit(0.0)))
