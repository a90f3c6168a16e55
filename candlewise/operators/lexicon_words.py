"""Weights for words that the sentiment lexicon lacks, learned from the comments that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewise.functions.columns import comment_text
from candlewise.functions.polarity import LexiconTooLarge, lexicon_lookup, tokens
from candlewise.operators.sentiment import with_polarity


def _with_terms(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The ``comments`` (id, words) that hold a term of the lexicon."""
    try:
        lookup = lexicon_lookup(lexicon)
    except LexiconTooLarge:
        terms = lexicon.where(F.lower("kind") == "term").select(F.lower("word").alias("word"))
        holding = comments.select("id", F.explode("words").alias("word")).join(terms, "word", "left_semi").select("id").distinct()
        return comments.join(holding, "id", "left_semi")
    return comments.where(F.exists("words", lambda w: F.coalesce(lookup.entry(w)["kind"] == "term", F.lit(False))))


def suggest_words(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each word that is in scored comments but not in the lexicon: ``word, comments, weight``.

    The weight is the mean polarity of the distinct comments that hold the word, whose
    number is ``comments``. Comments without any term of the lexicon have no polarity to
    learn from and don't count. A word of very many comments is added up in
    every task first.
    """
    distinct = comments.where("id is not null").select("id", "submission_title", "body").dropDuplicates(["id"])
    scored = with_polarity(distinct, lexicon).select("id", "polarity", F.array_distinct(tokens(comment_text())).alias("words"))
    found = _with_terms(scored, lexicon).select("polarity", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("comments"), F.avg("polarity").alias("weight"))
    return found.join(lexicon.select(F.lower("word").alias("word")), "word", "left_anti")
