"""Log-probabilities of texts under a backoff automaton of word sequences learned from the corpus.

The automaton's states are the sequences of up to ``ORDER - 1`` words seen in training.
A state has an arc for each word that followed it, which holds the word's smoothed
probability there, and a weighted failure arc to the state without its first word. A
walk takes a word's arc, or failure arcs until there is one. The last failure leads to a small
automaton that spells words byte by byte, so words never seen have a probability too.

There are as many states and arcs as the corpus brings, more than a task can hold. Each
is a hash with a count. Texts are packed in batches; a batch sends the hashes of its word
sequences, dealt out by their first bits, to where the counts of all batches are added up,
and gets the sums back. From these it builds the part of the automaton that its texts can
reach. Hashes travel as packed arrays of their differences, not as rows.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewise.llm.arrow_text import SPACE, WHITE_SPACE, hash_words, joined_bytes, mix, small_batches
from candlewise.sources.workspace import materialize

#: Words of the longest counted sequence.
ORDER = 3
#: Weight of a state's failure arc beside the counts of its other arcs.
FAILURE = 4.0
#: Added to each word's count in the base score.
SMOOTHING = 0.1
_CHUNK = 1 << 20
#: Hashes of single words are odd, all others even.
_END_WORD, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814E)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a sequence's hash within its part, and the least number of bits that name a part.
SEQUENCE_BITS, LEAST_BITS = 40, 7


def byte_stream(joined: np.ndarray) -> np.ndarray:
    """The bytes of all words, each word with one space after it."""
    gap = WHITE_SPACE[joined]
    kept = ~gap
    kept[1:] |= gap[1:] & ~gap[:-1]
    return np.where(gap, SPACE, joined)[kept].astype(np.uint8)


def _contexts(stream: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """Codes of each byte from lo to hi with the two before it. Before a word there are only spaces."""
    padded = np.full(hi - lo + 2, SPACE, np.uint32)
    head = max(lo - 2, 0)
    padded[2 - (lo - head):] = stream[head:hi]
    first = np.where(padded[1:-1] == SPACE, np.uint32(SPACE), padded[:-2])
    return first << np.uint32(16) | padded[1:-1] << np.uint32(8) | padded[2:]


def _summed(codes: Sequence[np.ndarray], counts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, place = np.unique(np.concatenate(codes), return_inverse=True)
    return values, np.bincount(place, np.concatenate(counts), len(values)).astype(np.int64)


def _pack(batches):
    """Arrow function: doc_id, text, scored, learned to batches of them, each in one value with an id of its own."""
    for batch in small_batches(batches, 1):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(batch)
        name = int.from_bytes(os.urandom(8), "little", signed=True)
        yield pa.record_batch([pa.array([name]), pa.array([batch.nbytes]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                              ["batch", "size", "texts"])


def _unpack(texts: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(texts.as_buffer()).read_next_batch()


def _count_bytes(batches):
    """Arrow function: packed texts to counts of the byte trigrams in those to learn from."""
    grams = []
    for batch in batches:
        for packed in batch.column("texts"):
            rows = _unpack(packed)
            stream = byte_stream(joined_bytes(rows.filter(rows.column(3)).column(1))[0])
            for lo in range(0, len(stream), _CHUNK):
                grams.append(np.unique(_contexts(stream, lo, min(lo + _CHUNK, len(stream))), return_counts=True))
            grams = [_summed(*zip(*grams))] if grams else []
    for codes, counts in grams:
        yield pa.record_batch([pa.array(codes.astype(np.int64)), pa.array(counts)], ["code", "n"])


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, all first bytes before all second ones, so that small numbers take little room."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T), 1)


def _unpacked(blob: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob.as_buffer()), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _sequences(joined: np.ndarray, at: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 1 to ORDER words that end at each place, one row for each length, and the place where each text starts.

    A text is a start mark, its words and an end mark. The hash of a sequence follows from that
    of its context and its last word. Hashes of sequences keep ``SEQUENCE_BITS`` bits after the
    first ``bits``, enough for two of a part's to be equal by chance only once in very many.
    """
    starts, words = hash_words(joined)
    bounds = np.searchsorted(starts, at)
    first = bounds + 2 * np.arange(len(at))
    single = np.full(first[-1], _END_WORD)
    inside = np.ones(len(single), bool)
    inside[first[:-1]] = inside[first[1:] - 1] = False
    single[inside] = words | np.uint64(1)
    single[first[:-1]] = _START
    kept = np.uint64(2**64 - 2 ** max(1, 64 - bits - SEQUENCE_BITS))
    found = [single]
    for _ in range(1, ORDER):
        context = np.concatenate([[_END_WORD], found[-1][:-1]])
        found.append(mix(context * _STEP + single) & kept)
    found[-1][first[:-1]] = 0  # no context, and never scored
    return np.stack(found), first


def _ask(bits: int):
    """Arrow function: packed texts to the hashes of their sequences with counts, by the first ``bits`` bits."""
    def run(batches):
        for batch in batches:
            for name, packed in zip(batch.column("batch"), batch.column("texts")):
                rows = _unpack(packed)
                hashes, first = _sequences(*joined_bytes(rows.column(1)), bits)
                values, place = np.unique(hashes, return_inverse=True)
                learned = np.repeat(rows.column(3).to_numpy(zero_copy_only=False), np.diff(first))
                counts = np.bincount(place.ravel()[np.tile(learned, ORDER)], minlength=len(values))
                parts, begin = np.unique(values >> np.uint64(64 - bits), return_index=True)
                # The first difference is the hash itself.
                steps = [np.diff(part, prepend=np.uint64(0)) for part in np.split(values, begin[1:])]
                yield pa.record_batch([
                    pa.array(np.full(len(parts), name.as_py())), pa.array(parts.astype(np.int64)), pa.array(map(_packed, steps), pa.binary()),
                    pa.array(map(_packed, np.split(counts, begin[1:])), pa.binary())], ["batch", "part", "hashes", "counts"])
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Each batch's hashes of one part to their counts in all batches; the first row also has the part's words and tokens."""
    hashes = [np.cumsum(_unpacked(h), dtype=np.uint64) for h in table.column("hashes")]
    counts = np.concatenate([_unpacked(c) for c in table.column("counts")])
    values, place = np.unique(np.concatenate(hashes), return_inverse=True)
    sums = np.bincount(place, counts, len(values)).astype(np.int64)
    words = sums[(values & np.uint64(1)).astype(bool)]
    cuts = np.cumsum([len(h) for h in hashes])[:-1]
    once = lambda n: pa.array([int(n), *[0] * (len(hashes) - 1)], pa.int64())
    return pa.table({"batch": table.column("batch"), "part": table.column("part"),
                     "sums": pa.array(map(_packed, np.split(sums[place], cuts)), pa.binary()),
                     "kinds": once((words > 0).sum()), "tokens": once(words.sum())})


class SpellingAutomaton:
    """Arcs of all states, compiled to the log10 probability of each byte after each two.

    Bytes are numbered by first use in training, with one number for all others,
    which keeps the arc table as small as the text allows.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        seen = np.unique(np.concatenate([codes >> 16, codes >> 8 & 255, codes & 255, [SPACE]]))
        self.number = np.full(256, len(seen), np.int64)
        self.number[seen] = np.arange(len(seen))
        self.size = size = len(seen) + 1
        three = np.zeros((size, size, size), np.float64)
        np.add.at(three, tuple(self.number[c] for c in (codes >> 16, codes >> 8 & 255, codes & 255)), counts)
        chance = np.full(size, 1 / 256)
        for table in (three.sum(axis=(0, 1)), three.sum(axis=0), three):
            chance = self._back_off(table, chance)
        self.arcs = np.log10(chance).astype(np.float32).ravel()

    @staticmethod
    def _back_off(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Witten-Bell probabilities: a state's failure weight follows from how many different bytes it has seen."""
        total, kinds = counts.sum(axis=-1, keepdims=True), (counts > 0).sum(axis=-1, keepdims=True)
        failure = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        return counts / np.maximum(total + kinds, 1) + failure * shorter

    def spell(self, stream: np.ndarray) -> np.ndarray:
        """log10 probability of each word with the space after it."""
        steps = np.zeros(len(stream))
        for lo in range(0, len(stream), _CHUNK):
            codes = _contexts(stream, lo, min(lo + _CHUNK, len(stream)))
            state = self.number[codes >> 16] * self.size + self.number[codes >> 8 & 255]
            steps[lo:lo + _CHUNK] = self.arcs[state * self.size + self.number[codes & 255]]
        gap = stream == SPACE
        first = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
        return np.add.reduceat(steps, first) if len(first) else steps[:0]


class WordAutomaton:
    """The states and arcs that a batch of texts can reach.

    ``sequences`` numbers the sequence of each length that ends at each place; ``counts`` has how
    often each was seen, ``sample`` one place (in the flattened table) of each. A sequence is
    an arc from the state of its context, and a state itself. All weights are natural logarithms.
    """

    def __init__(self, sequences: np.ndarray, counts: np.ndarray, sample: np.ndarray, spelled: np.ndarray, total: int):
        self.sequences, self.seen = sequences, counts > 0
        self.failure = math.log(FAILURE) - np.log(counts + FAILURE)
        with np.errstate(divide="ignore"):
            seen = np.log(counts)
        length, place = np.divmod(sample, sequences.shape[1])
        self.arc = np.zeros(len(counts))
        for k in range(ORDER):
            own = np.flatnonzero((length == k) & (self.seen | (k == 0)))
            at = place[own]
            shorter = self.arc[sequences[k - 1, at]] if k else spelled[at]
            context = counts[sequences[k - 1, at - 1]] if k else total
            self.arc[own] = np.logaddexp(seen[own], math.log(FAILURE) + shorter) - np.log(context + FAILURE)

    def walk(self, places: np.ndarray) -> np.ndarray:
        """Log-probability of the word at each of ``places`` from the state that the words before it lead to.

        That state is the longest sequence seen that ends there, at most ``ORDER - 1``
        words long, so all steps of a walk are taken at once.
        """
        score, waiting = np.zeros(len(places)), np.ones(len(places), bool)
        for k in range(ORDER - 1, 0, -1):
            state, arc = self.sequences[k - 1, places - 1], self.sequences[k, places]
            there = waiting & self.seen[state]
            taken = there & self.seen[arc]
            score[taken] += self.arc[arc[taken]]
            waiting &= ~taken
            failed = there & waiting
            score[failed] += self.failure[state[failed]]
        score[waiting] += self.arc[self.sequences[0, places[waiting]]]
        return score


def _score(automaton: SpellingAutomaton, total: int, distinct: int, bits: int):
    """Arrow function: a batch of texts and the counts of its sequences to scores."""
    scale = math.log10(total + SMOOTHING * (distinct + 1))

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        rows = _unpack(texts.column("texts")[0])
        joined, at = joined_bytes(rows.column(1))
        hashes, first = _sequences(joined, at, bits)
        counts = np.concatenate([_unpacked(s) for s in answers.sort_by("part").column("sums")]).astype(np.int64)
        _, sample, sequences = np.unique(hashes, return_index=True, return_inverse=True)
        sequences = sequences.reshape(hashes.shape)
        token = np.ones(hashes.shape[1], bool)
        token[first[:-1]] = False
        # The end mark counts as one byte.
        spelled, word = np.full(hashes.shape[1], -math.log(256)), token.copy()
        word[first[1:] - 1] = False
        spelled[word] = automaton.spell(byte_stream(joined)) * math.log(10)
        token = np.flatnonzero(token)
        score = WordAutomaton(sequences, counts, sample, spelled, total).walk(token)
        begin, seen = first[:-1] - np.arange(len(rows)), counts[sequences[0, token]]
        n_tokens = np.diff(first) - 1
        each = lambda x: np.add.reduceat(x, begin)
        return pa.table({
            "doc_id": rows.column(0), "n_tokens": n_tokens, "n_known": each((seen > 0).astype(np.int64)),
            "train_tokens": np.full(len(rows), total), "base_score": each(np.log10(seen + SMOOTHING)) - n_tokens * scale,
            "score": each(score) / math.log(10)}).filter(rows.column(2))
    return run


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of each of ``docs`` (doc_id, text) learned from ``training`` (text), as ``score_rows`` returns them."""
    yes, no = F.lit(True), F.lit(False)
    return score_rows(docs.select("doc_id", "text", yes.alias("scored"), no.alias("learned")).unionAll(
        training.select(F.lit(None).cast("bigint"), "text", no, yes)))


def score_rows(rows: DataFrame) -> DataFrame:
    """Log10 probabilities of the ``scored`` ones of ``rows`` (doc_id, text, scored, learned) by the ``learned`` ones.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one
    row for each scored row: words and one end mark, those of them seen in
    training, all training tokens, the text's probability by smoothed word
    frequencies and by the backoff model. Words are split at ASCII white space
    and compared with A-Z in lower case. A null text counts as empty and has only
    its end mark. Repeated rows are scored and learned as often as they stand.
    With no training text every byte and end mark has probability 1/256 and base scores rest
    on smoothing alone. A single text must fit into a task's memory some 30 times.
    """
    packed = materialize(rows.select(F.col("doc_id").cast("bigint"), "text", "scored", "learned").mapInArrow(
        _pack, "batch bigint, size bigint, texts binary"), "packed-texts")
    trigrams = packed.select("texts").mapInArrow(_count_bytes, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    size = packed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bits = max(LEAST_BITS, (size >> 23).bit_length())
    asked = packed.select("batch", "texts").mapInArrow(
        _ask(bits), "batch bigint, part bigint, hashes binary, counts binary")
    answers = materialize(asked.groupBy("part").applyInArrow(
        _add_up, "batch bigint, part bigint, sums binary, kinds bigint, tokens bigint"), "sequence-counts")
    distinct, total = answers.agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    automaton = SpellingAutomaton(trigrams["code"].to_numpy(np.int64), trigrams["n"].to_numpy(np.float64))
    return packed.select("batch", "texts").groupBy("batch").cogroup(answers.select("batch", "part", "sums").groupBy("batch")).applyInArrow(
        _score(automaton, total, distinct, bits),
        "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
