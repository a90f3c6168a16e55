"""Byte-pair encoding and decoding of whole texts as streams.

A text is split into pre-tokens, and merges never cross them. Within a
pre-token the encoder reads left to right and emits a token as soon as no later
byte can change it. How far a later byte can reach back follows from the merge
list alone (``lookahead``), so the encoder holds a bounded window however long
the pre-token is. Decoding turns ids into bytes and feeds them to an
incremental UTF-8 decoder, which carries unfinished characters from one piece to
the next.
"""

from __future__ import annotations

import array
import codecs
import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from candlewise.llm.arrow_text import small_batches

#: How byte-level BPE vocabularies of this family split text into pre-tokens.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same for ASCII texts, which take less time this way.
ASCII_PRE_TOKEN = re.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+""")
#: Encoded pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 400_000
#: The same where the ids themselves are returned, which takes memory beside it.
REMEMBERED_WITH_IDS = 100_000
#: Pre-tokens, and ids, that are in work at once.
_STEP = 1 << 14


def byte_characters() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class ByteBpe:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        tokenizer = json.loads(definition)
        model, splitter = tokenizer["model"], tokenizer["pre_tokenizer"] or {}
        if (model["type"], splitter.get("type"), tokenizer["normalizer"]) != ("BPE", "ByteLevel", None) or any(
                (splitter.get("add_prefix_space"), not splitter.get("use_regex", True), model.get("ignore_merges"))):
            raise ValueError("only byte-level BPE without a normalizer or prefix space is supported")
        to_byte = byte_characters()
        as_bytes = lambda text: bytes(to_byte[c] for c in text)
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.bytes_of = {i: b for b, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(as_bytes(a), as_bytes(b)) for a, b in pairs]
        self.merged = [a + b for a, b in self.merges]
        self.rank = {pair: i for i, pair in enumerate(self.merges)}
        self.lookahead = self._reach()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                           ) if self.special else None
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def _reach(self) -> int:
        """The most bytes before the end of the read text that a later byte can still change.

        A later byte first changes what the last read bytes merge with. That
        reaches further back only when a merge takes in the token to its left,
        and only through merges of rising rank whose right part begins with the
        left part of the one before. The longest such chain is the bound.
        """
        reach: dict[bytes, int] = {}
        most = 0
        for left, right in self.merges:
            before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
            reach[left] = max(reach.get(left, 0), before + len(left))
            most = max(most, reach[left])
        return most + max(len(a) + len(b) for a, b in self.merges) if self.merges else 1

    def _merged(self, window: bytes) -> list[bytes]:
        """The tokens of ``window`` as if nothing followed."""
        parts = [window[i:i + 1] for i in range(len(window))]
        rank, none = self.rank.get, len(self.merges)
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i] = self.merged[best]
            del parts[i + 1], ranks[i]
            # Only the pairs on both sides of the new token have changed.
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), none)
        return parts

    def transduce(self, data: bytes) -> Iterator[int]:
        """Ids of one pre-token, each as soon as it is stable; the window stays within twice the lookahead."""
        at, read = 0, 2 * self.lookahead
        while at < len(data):
            window = data[at:at + read]
            stable = len(data) if at + read >= len(data) else at + read - self.lookahead
            for token in self._merged(window):
                if at + len(token) > stable:
                    break
                yield self.ids[token]
                at += len(token)

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of ``text`` as little-endian 32-bit integers, in pieces of bounded size."""
        known = self.known
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                yield self.special[part].to_bytes(4, "little")
                continue
            pattern = ASCII_PRE_TOKEN if part.isascii() else PRE_TOKEN
            pieces = (m.group() for m in pattern.finditer(part)) if len(part) > 1 << 20 else iter(pattern.findall(part))
            while step := list(islice(pieces, _STEP)):
                try:
                    yield b"".join([known[p] for p in step])
                except KeyError:
                    yield b"".join([known.get(p) or self._learn(p) for p in step])

    def _learn(self, piece: str) -> bytes:
        ids = np.fromiter(self.transduce(piece.encode()), "<u4").tobytes()
        if len(piece) <= 64:
            if len(self.known) >= self.remembered:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def decode(self, encoded: Iterator[bytes]) -> Iterator[str]:
        """The text of encoded ids; bytes that are no valid UTF-8 become U+FFFD."""
        decoder, bytes_of = codecs.getincrementaldecoder("utf-8")("replace"), self.bytes_of.__getitem__
        for ids in encoded:
            yield decoder.decode(b"".join(map(bytes_of, array.array("I", ids))))
        yield decoder.decode(b"", True)


@lru_cache(maxsize=2)
def _loaded(definition: str, remembered: int = REMEMBERED) -> ByteBpe:
    """Kept by the Python worker from one task to the next."""
    return ByteBpe(definition, remembered)


def _map_texts(definition: str, names: list[str], each, remembered: int = REMEMBERED):
    """Arrow function: doc_id, text to doc_id and what ``each`` returns for the text."""
    def run(batches):
        bpe = _loaded(definition, remembered)
        for batch in small_batches(batches, 1):
            rows = [each(bpe, text.as_py() or "") for text in batch.column(1)]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.record_batch([batch.column(0), *(pa.array(list(c), kind) for c, kind in zip(columns, map(_KINDS.get, names)))],
                                  ["doc_id", *names])
    return run


_KINDS = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(), "ids": pa.list_(pa.int64()),
          "exact": pa.bool_()}


def _digest(bpe: ByteBpe, text: str) -> tuple[int, str, str]:
    ids, decoded, count = hashlib.sha256(), hashlib.sha256(), 0

    def passed():
        nonlocal count
        for part in bpe.encode(text):
            ids.update(part)
            count += len(part) // 4
            yield part

    for part in bpe.decode(passed()):
        decoded.update(part.encode())
    return count, ids.hexdigest(), decoded.hexdigest()


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of each of ``docs`` (doc_id, text): ``doc_id, n_tokens, ids, exact``.

    ``exact`` tells whether decoding the ids gives the text back.
    ``definition`` is the text of a tokenizer JSON file. Strings of its added
    tokens become those tokens; no others are added. Null counts as empty text,
    which has no ids. Every row, repeated or not, gives one row.
    """
    def each(bpe, text):
        parts = list(bpe.encode(text))
        ids = np.frombuffer(b"".join(parts), "<u4")
        return len(ids), ids.astype(np.int64), "".join(bpe.decode(parts)) == text
    return docs.select("doc_id", "text").mapInArrow(
        _map_texts(definition, ["n_tokens", "ids", "exact"], each, REMEMBERED_WITH_IDS), "doc_id bigint, n_tokens bigint, ids array<bigint>, exact boolean")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """Text of each of ``encoded`` (doc_id, ids): ``doc_id, text``. Null ids give an empty text."""
    def run(batches):
        bpe = _loaded(definition)
        for batch in batches:
            texts = ["".join(bpe.decode([np.array(ids.as_py() or [], "<u4").tobytes()])) for ids in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Checksums of each text's ids and of the text decoded from them, holding neither as a whole.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``; the first digest is
    over little-endian unsigned 32-bit ids, the second over UTF-8. Rows as in
    ``encode_texts``.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _map_texts(definition, ["n_tokens", "ids_sha256", "decoded_sha256"], _digest),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
