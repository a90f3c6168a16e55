"""Scores of the backoff automaton against a plain Python one that walks word by word."""

import math
import re
from collections import Counter

from candlewise.llm.language_model import FAILURE, score_texts
from sample_tables import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
START, END = "<start>", "<end>"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


class Speller:
    """Probability of each byte of a word after the two before it, backing off to fewer."""

    def __init__(self, words):
        self.counts = [{}, {}, {}]
        for word in words:
            stream = b"  " + word.encode() + b" "
            for i in range(2, len(stream)):
                for k in range(3):
                    self.counts[k].setdefault(stream[i - k:i], Counter())[stream[i]] += 1

    def spell(self, word):
        if word == END:
            return -math.log(256)
        stream, score = b"  " + word.encode() + b" ", 0.0
        for i in range(2, len(stream)):
            p = 1 / 256
            for k in range(3):
                if seen := self.counts[k].get(stream[i - k:i]):
                    total = sum(seen.values()) + len(seen)
                    p = seen[stream[i]] / total + len(seen) / total * p
            score += math.log(p)
        return score


def plain_scores(texts, training):
    counts, speller = Counter(), Speller(w for t in training for w in words_of(t))
    for text in training:
        tokens = [START, *words_of(text), END]
        for i in range(len(tokens)):
            for k in range(1, min(i + 1, 3) + 1):
                counts[tuple(tokens[i + 1 - k:i + 1])] += 1
            if i == 1:
                counts[END, START, tokens[1]] += 1
        counts[END, START] += 1
    total = sum(n for s, n in counts.items() if len(s) == 1 and s != (START,))

    def arc(state, word, spelled):
        shorter = arc(state[1:], word, spelled) if state else spelled
        among = counts[state] if state else total
        return math.log(counts[*state, word] + FAILURE * math.exp(shorter)) - math.log(among + FAILURE)

    for text in texts:
        state, score = (END, START), 0.0
        for word in [*words_of(text), END]:
            while state and not counts[state]:
                state = state[1:]
            while state and not counts[*state, word]:
                score += math.log(FAILURE / (counts[state] + FAILURE))
                state = state[1:]
            score += arc(state, word, speller.spell(word))
            state = (*state, word)[-2:]
        yield score / math.log(10)


def test_scores_equal_a_walk_word_by_word(spark):
    docs = [r.text for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect() if len(r.text or "") < 3000]
    training, texts = docs[:60], docs[40:100] + ["", None, "unseen-word", "the", "the unseen-word the of the"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in score_texts(rows, spark.createDataFrame([(t,) for t in training], "text string")).collect()}
    for i, want in enumerate(plain_scores(texts, training)):
        assert math.isclose(got[i], want, rel_tol=1e-5, abs_tol=1e-4), (i, got[i], want)
