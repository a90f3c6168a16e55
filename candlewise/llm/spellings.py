"""Spelling variants of words: which frequent word a rarer one is most likely meant to be.

Two words are near if they differ by exactly one inserted, deleted or replaced
letter. Near words have nearly the same letters, whatever their order. So words are
arranged in a trie by how often each of ``LETTERS`` occurs in them, one group of
letters a level. A search goes down all levels at once with a budget of one
letter too many and one too few, and only the words at the leaves it reaches are
compared letter by letter.

A trie over all words would grow with the corpus. But one edit leaves either the
first or the last half of a word as it is. So there is a trie for the words that
share a half, and each word is in four of these: by its first and its last
half, among words of its length and one more and of its length and one less.
Where very many words share a half, the words are dealt to several tries, and each
word searches all of them.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewise.llm.arrow_text import small_batches
from candlewise.llm.sorted_groups import portions, spread, whole_groups
from candlewise.sources.workspace import materialize

WORD = re.compile("[a-zÀ-ÿ]+")
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: How many times as frequent as a word its form must be.
FORM_RATIO = 10
#: Letter groups by frequency; all other letters are one more group.
LETTERS = ["e", "a", "i", "n", "t", "r", "o", "s", "h", "ld", "ucm"]
#: Different words that a task counts before it hands them on.
HELD_WORDS = 1 << 17
#: Words of one trie.
TRIE_WORDS = 1 << 16
#: Searches in work at once, times the words that each can meet.
VISITS = 1 << 21

_GROUP = np.full(256, len(LETTERS))
for _place, _letters in enumerate(LETTERS):
    _GROUP[list(_letters.encode())] = _place


def _count_words(batches):
    """Arrow function: text to word, n."""
    counts = Counter()

    def handed_on():
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in small_batches(batches, 0):
        for text in batch.column(0):
            counts.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) > HELD_WORDS:
                yield handed_on()
                counts.clear()
    yield handed_on()


class LetterTrie:
    """Tries of the words in each of many groups. ``letters`` has all words' bytes, ``start`` where each word begins."""

    def __init__(self, letters: np.ndarray, start: np.ndarray, group: np.ndarray):
        self.letters, self.start, self.size = letters, start[:-1], np.diff(start)
        kinds = len(LETTERS) + 1
        owner = np.repeat(np.arange(len(group)), self.size)
        counts = np.bincount(owner * kinds + _GROUP[letters], minlength=kinds * len(group)).reshape(-1, kinds)
        self.counts = np.minimum(counts, 253) + 1
        self.top, self.levels = group, []
        node = group
        for k in range(kinds):
            edges, node = np.unique(node * 256 + self.counts[:, k], return_inverse=True)
            self.levels.append(edges)
        self.words = np.argsort(node, kind="stable")
        self.first = np.searchsorted(node[self.words], np.arange(len(self.levels[-1]) + 1))

    def similar(self, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of the words ``asking`` and those of their group that have at most one letter more and one less."""
        node, surplus, deficit = self.top[asking], np.zeros(len(asking), bool), np.zeros(len(asking), bool)
        for k, edges in enumerate(self.levels):
            reached = []
            for step in (-1, 0, 1):
                open_ = ~deficit if step < 0 else ~surplus if step else np.ones(len(asking), bool)
                edge = node[open_] * 256 + self.counts[asking[open_], k] + step
                at = np.searchsorted(edges, edge)
                there = edges[np.minimum(at, len(edges) - 1)] == edge
                reached.append((asking[open_][there], at[there], surplus[open_][there] | (step > 0), deficit[open_][there] | (step < 0)))
            asking, node, surplus, deficit = (np.concatenate(x) for x in zip(*reached))
        owner, word = spread(self.first[node], self.first[node + 1] - self.first[node])
        return asking[owner], self.words[word]

    def _agreeing(self, a: np.ndarray, b: np.ndarray, last: bool) -> np.ndarray:
        """Letters that the words a and b have in common at their beginning or, with ``last``, at their end."""
        least, same = np.minimum(self.size[a], self.size[b]), np.zeros(len(a), np.int64)
        from_a, from_b = (self.start[x] + (self.size[x] - 1 if last else 0) for x in (a, b))
        on, k = np.arange(len(a)), 0
        while len(on):
            on = on[k < least[on]]
            step = -k if last else k
            on = on[self.letters[from_a[on] + step] == self.letters[from_b[on] + step]]
            k += 1
            same[on] = k
        return same

    def near(self, asking: np.ndarray, last_half: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of near words of one group that have the group's half in common; ``shorter`` is the least length there.

        A pair that shares both halves is left to the group of the first one, and one of
        two longer words to their own.
        """
        a, b = self.similar(asking)
        fits = (a != b) & (np.minimum(self.size[a], self.size[b]) == shorter[a])
        a, b = a[fits], b[fits]
        head = self._agreeing(a, b, False)
        fits = (head >= shorter[a] // 2) != last_half[a]
        a, b, head = a[fits], b[fits], head[fits]
        tail = self._agreeing(a, b, True)
        # Replaced: all but one letter agree. Inserted: all letters of the shorter word do.
        fits = head + tail >= shorter[a] - (self.size[a] == self.size[b])
        return a[fits], b[fits]


def _near_words(batches):
    """Arrow function: trie, last_half, shorter, stored, word, n, sorted by trie, to word, near, near_n."""
    for table in whole_groups(batches):
        _, at, size = np.unique(table.column("trie").to_numpy(), return_inverse=True, return_counts=True)
        table = table.filter(pa.array(size[at] > 1))
        if not table.num_rows:
            continue
        _, group, size = np.unique(table.column("trie").to_numpy(), return_inverse=True, return_counts=True)
        last_half, stored, shorter = (table.column(c).to_numpy() for c in ("last_half", "stored", "shorter"))
        words = table.column("word").to_pylist()
        letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        trie = LetterTrie(letters, np.cumsum([0, *map(len, words)]), group)
        n, word = table.column("n").combine_chunks(), table.column("word").combine_chunks()
        for lo, hi in portions(size[group], VISITS):
            a, b = trie.near(np.arange(lo, hi), last_half, shorter)
            a, b = a[stored[b]], b[stored[b]]
            yield pa.record_batch([word.take(pa.array(a)), word.take(pa.array(b)), n.take(pa.array(b))], ["word", "near", "near_n"])


def _tries(words: DataFrame, trie_words: int) -> DataFrame:
    """``words`` (word, n) in each trie that they are stored in or search."""
    length = F.length("word")
    halves = []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        for last, text in ((False, F.substring("word", F.lit(1), half)), (True, F.substring("word", length - half + 1, half))):
            halves.append(F.struct(F.lit(last).alias("last_half"), shorter.cast("bigint").alias("shorter"),
                                   F.xxhash64(F.lit(last), shorter, text).alias("half")))
    spread_out = words.select("word", "n", F.inline(F.array(*halves))).where(F.col("shorter") >= LEAST_LENGTH)
    large = spread_out.groupBy("half").agg(F.count("*").alias("size")).where(F.col("size") > trie_words).select(
        "half", F.ceil(F.col("size") / trie_words).cast("int").alias("tries"))
    own = F.pmod(F.hash("word"), F.col("tries"))
    dealt = F.transform(F.sequence(F.lit(0), F.col("tries") - 1), lambda i: F.struct(
        F.xxhash64("half", i).alias("trie"), (i == own).alias("stored")))
    one = F.array(F.struct(F.col("half").alias("trie"), F.lit(True).alias("stored")))
    return spread_out.join(large, "half", "left").select(
        "last_half", "shorter", "word", "n", F.inline(F.when(F.col("tries").isNull(), one).otherwise(dealt))).select(
        "trie", "last_half", "shorter", "stored", "word", "n")


def count_words(docs: DataFrame) -> DataFrame:
    """Words of all ``docs`` (text) with their number of occurrences: ``word, n``. A-Z count as lower case."""
    return docs.select("text").mapInArrow(_count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word of ``forms`` (word, form) leads to: ``word, root``.

    A form is many times as frequent as its word, so there is no circle, and each round
    halves the way that is left.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.toDF("root", "further")
        roots = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        moved = roots.where("moved")
        roots = roots.drop("moved")
        if moved.isEmpty():
            return roots


def group_spellings(docs: DataFrame, trie_words: int = TRIE_WORDS) -> DataFrame:
    """Words of ``docs`` (text) with the more frequent word that each is a variant of.

    Returns ``word, form, root, n, n_near, form_n`` for each word of
    ``LEAST_LENGTH`` letters and ``LEAST_COUNT`` occurrences or more: its most frequent
    near word (the smallest of equals) if that is ``FORM_RATIO`` times as frequent,
    else null; the last word that forms lead to, or the word itself; its occurrences;
    the number of near words; the form's occurrences or null. Words are runs of
    Latin letters up to U+00FF, A-Z in lower case. Null and empty texts have none, and
    an empty table gives no rows. Repeated rows count each time. Other columns are
    ignored.
    """
    words = materialize(count_words(docs).where((F.col("n") >= LEAST_COUNT) & (F.length("word") >= LEAST_LENGTH)), "counted-words")
    tries = _tries(words, trie_words).repartition("trie").sortWithinPartitions("trie")
    near = tries.mapInArrow(_near_words, "word string, near string, near_n bigint").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    form_n = F.when(-F.col("best.rank") >= FORM_RATIO * F.col("n"), -F.col("best.rank"))
    judged = materialize(words.join(near, "word", "left").select(
        "word", F.when(form_n.isNotNull(), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), form_n.alias("form_n")), "word-forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
