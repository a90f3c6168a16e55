"""Benchmark items hidden in documents, found by exact pieces and confirmed by edit distance.

An item may appear with some words changed, added or dropped. With an error
budget of k words, an item cut into k + 1 pieces keeps at least one piece
untouched in every occurrence within the budget. So documents are searched for
exact pieces, and only the places around a hit are aligned with the item, using
Myers' bit-parallel edit distance over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewise.llm.arrow_text import NOT_ALPHANUMERIC, shingles, small_batches, text_words

#: Share of an item's words that may differ.
ERROR_RATE = 0.2
#: Items with fewer words are everyday phrases; finding them proves nothing.
MIN_WORDS = 5
#: Characters of scripts written without spaces. Each is a word of its own, and counts as half a word of an item's length.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
#: Item text searched for in one pass over the documents. More items take more passes.
BLOCK_BYTES = 16 << 20
#: Words of a piece that are looked up before the whole piece is compared.
KEY_WORDS = 3


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    apart = pc.replace_substring_regex(pc.utf8_lower(texts), f"({UNSPACED})", r" \1 ")
    return text_words(apart, NOT_ALPHANUMERIC)


class Pattern:
    """One item's words as bit masks for Myers' algorithm."""

    def __init__(self, item_id, words: np.ndarray, rate: float):
        self.item_id, self.words = item_id, words
        self.budget = int(rate * len(words))
        self.forward = self._masks(words.tolist())
        self.backward = self._masks(words[::-1].tolist())

    @staticmethod
    def _masks(words: list[int]) -> dict[int, int]:
        masks: dict[int, int] = {}
        for i, w in enumerate(words):
            masks[w] = masks.get(w, 0) | 1 << i
        return masks

    def pieces(self) -> list[tuple[int, int]]:
        """Start and end of the budget + 1 pieces."""
        cuts = [i * len(self.words) // (self.budget + 1) for i in range(self.budget + 2)]
        return list(zip(cuts, cuts[1:]))

    def _nearest(self, masks: dict[int, int], text: list[int], anchored: int) -> tuple[int, int]:
        """Smallest distance of the item to a stretch of ``text`` and where the first such stretch ends.

        ``anchored`` 1 lets stretches start only where ``text`` does, 0 anywhere.
        """
        size = len(self.words)
        full, top = (1 << size) - 1, 1 << (size - 1)
        more, less, distance, best = full, 0, size, (size, 0)
        for at, word in enumerate(text, 1):
            same = masks.get(word, 0)
            down = same | less
            across = (((same & more) + more) ^ more) | same
            up, fall = (less | ~(across | more)) & full, more & across
            distance += bool(up & top) - bool(fall & top)
            up, fall = up << 1 | anchored, fall << 1
            more, less = (fall | ~(down | up)) & full, up & down & full
            best = min(best, (distance, at))
        return best

    def find(self, text: list[int]) -> tuple[int, int, int] | None:
        """Distance, start and end of the best occurrence in ``text`` within the budget."""
        distance, end = self._nearest(self.forward, text, 0)
        if distance > self.budget:
            return None
        _, length = self._nearest(self.backward, text[:end][::-1], 1)
        return distance, end - length, end


def _index(patterns: list[Pattern]) -> dict[int, tuple[np.ndarray, list, np.ndarray]]:
    """By key length: the sorted keys, the pieces they begin, and a table that rules most other words out."""
    found: dict[int, list] = {}
    for pattern in patterns:
        for a, b in pattern.pieces():
            size = min(KEY_WORDS, b - a)
            found.setdefault(size, []).append((int(shingles(pattern.words[a:a + size], size)[0]), pattern, a, b))
    index = {}
    for size, pieces in found.items():
        pieces.sort(key=lambda p: p[0])
        keys = np.array([p[0] for p in pieces], np.uint64)
        possible = np.zeros(1 << 22, bool)
        possible[keys >> np.uint64(42)] = True
        index[size] = keys, pieces, possible
    return index


def _search(items: list[tuple[int, str]], rate: float, min_words: int):
    """Arrow function: doc_id, text to one row for each document and item found in it."""
    ids = [i for i, _ in items]
    texts = pa.array([t for _, t in items], pa.string())
    words, at = _words(texts)
    halves = pc.count_substring_regex(texts, UNSPACED).to_pylist()
    index = _index([Pattern(i, words[a:b], rate) for i, a, b, n in zip(ids, at, at[1:], halves) if b - a - n / 2 >= min_words])

    def run(batches):
        for batch in small_batches(batches, 1):
            words, at = _words(batch.column(1))
            places: dict[tuple[int, int], tuple[Pattern, list]] = {}
            for size, (keys, pieces, possible) in index.items():
                if len(words) < size:
                    continue
                seen = shingles(words, size)
                hits = np.flatnonzero(possible[seen >> np.uint64(42)])
                first = np.searchsorted(keys, seen[hits])
                for p, k in zip(hits.tolist(), first.tolist()):
                    while k < len(keys) and keys[k] == seen[p]:
                        _, pattern, a, b = pieces[k]
                        k += 1
                        if np.array_equal(words[p:p + b - a], pattern.words[a:b]):
                            doc = int(np.searchsorted(at, p, "right")) - 1
                            lo = max(int(at[doc]), p - a - pattern.budget)
                            hi = min(int(at[doc + 1]), p - a + len(pattern.words) + pattern.budget)
                            places.setdefault((doc, id(pattern)), (pattern, []))[1].append((lo, hi))
            rows = []
            for (doc, _), (pattern, spans) in places.items():
                joined: list[list[int]] = []
                for lo, hi in sorted(spans):
                    if joined and lo <= joined[-1][1]:
                        joined[-1][1] = max(hi, joined[-1][1])
                    else:
                        joined.append([lo, hi])
                found = [(f[0], lo + f[1] - int(at[doc]), lo + f[2] - int(at[doc]))
                         for lo, hi in joined if (f := pattern.find(words[lo:hi].tolist()))]
                if found:
                    rows.append((doc, pattern.item_id, *min(found), pattern.budget))
            doc, *rest = zip(*rows) if rows else [()] * 6
            yield pa.record_batch([batch.column(0).take(pa.array(doc, pa.int64())),
                                   *(pa.array(c, pa.int64()) for c in rest)],
                                  ["doc_id", "item_id", "distance", "first_word", "end_word", "budget"])
    return run


def find_leaks(docs: DataFrame, items: DataFrame, rate: float = ERROR_RATE, min_words: int = MIN_WORDS) -> DataFrame:
    """Benchmark ``items`` (item_id, text) that appear in ``docs`` (doc_id, text).

    Returns one row for each document and item found in it: ``doc_id, item_id,
    distance, first_word, end_word, budget``. The distance counts changed,
    added and dropped words of the best occurrence and is at most ``rate``
    times the item's words; first_word and end_word (exclusive) locate it among
    the document's words. Words are runs of letters and digits, compared in
    lower case; in scripts without spaces, such as Chinese, Japanese and Thai,
    every character is one, and an item needs twice as many. Documents without an item give no row. Null or empty texts and
    items of fewer than ``min_words`` words match nothing. A repeated document
    row gives its rows again; a repeated item row adds nothing.

    Items are searched in blocks of bounded size, one pass over the documents
    for each, so that what is sent to the executors has a fixed bound.
    """
    items = items.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = docs.select("doc_id", "text").mapInArrow(
            _search([(r.item_id, r.text) for r in rows], rate, min_words),
            "doc_id bigint, item_id bigint, distance bigint, first_word bigint, end_word bigint, budget bigint")
        found = part if found is None else found.union(part)
    return found
