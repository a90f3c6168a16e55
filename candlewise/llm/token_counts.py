"""Token counts of whole texts without encoding each text.

A text's count is the sum over its pre-tokens. The corpus repeats them, so each
distinct pre-token is counted once: documents are reduced to pre-token
frequencies, these go to the bucket that owns the pre-token, the bucket counts
its distinct pre-tokens and returns one partial sum for each document.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewise.llm.byte_bpe import PRE_TOKEN

#: Parts into which the distinct pre-tokens are dealt.
BUCKETS = 512
#: A pre-token in more than this share of a batch's texts is counted there, so no bucket gets a row from every text.
COMMON = 1 / 32

_SPLIT = pa.schema([("bucket", pa.int32()), ("base", pa.int64()), ("pieces", pa.list_(pa.string())),
                    ("texts_with", pa.list_(pa.int32())), ("texts", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
                    ("doc_ids", pa.list_(pa.int64())), ("n_bytes", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64()))])
_SUMS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    """Kept by the Python worker from one task to the next. Spark runs the tasks in parallel, so it uses one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lengths(tokenizer, pieces: list[str]) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


def _frequencies(definition: str):
    """Arrow function: row, doc_id, text to frequencies by bucket, and one row of what is known of the texts."""
    def run(batches):
        tokenizer = _tokenizer(definition)
        added = [regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        special = regex.compile("|".join(added) or r"(?!)")
        for batch in batches:
            if not len(batch):
                continue
            number, found, times, sizes = {}, [], [], []
            known = np.zeros(len(batch), np.int64)
            for i, text in enumerate(batch.column(2)):
                text = text.as_py() or ""
                sizes.append(len(text.encode()))
                parts = special.split(text)
                known[i] = len(parts) - 1
                counted = Counter(PRE_TOKEN.findall(parts[0]) if len(parts) == 1 else
                                  chain.from_iterable(map(PRE_TOKEN.findall, parts)))
                found.append(np.fromiter([number.setdefault(p, len(number)) for p in counted], np.int64, len(counted)))
                times.append(np.fromiter(counted.values(), np.int64, len(counted)))
            texts = np.repeat(np.arange(len(batch)), list(map(len, found)))
            found, times, pieces = np.concatenate(found), np.concatenate(times), list(number)

            texts_with = np.bincount(found, minlength=len(pieces))
            common = texts_with > 8 + COMMON * len(batch)
            length = np.zeros(len(pieces), np.int64)
            length[common] = _lengths(tokenizer, [pieces[k] for k in np.flatnonzero(common)])
            known += np.bincount(texts, length[found] * times, len(batch)).astype(np.int64)

            rest = np.flatnonzero(~common)
            bucket = np.fromiter((xxhash.xxh32_intdigest(pieces[k]) % BUCKETS for k in rest), np.int64, len(rest))
            order = rest[np.argsort(bucket, kind="stable")]
            place = np.full(len(pieces), -1)
            place[order] = np.arange(len(order))
            at = place[found]
            sent = np.argsort(at, kind="stable")[np.count_nonzero(at < 0):]
            cuts = np.searchsorted(np.sort(bucket), np.arange(BUCKETS + 1))
            postings = np.concatenate([[0], np.cumsum(texts_with[order])])[cuts]
            listed = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            base = batch.column(0)[0].as_py()
            yield pa.record_batch([
                pa.array(range(BUCKETS), pa.int32()), pa.array([base] * BUCKETS, pa.int64()),
                listed(cuts, pa.array([pieces[k] for k in order], pa.string())),
                listed(cuts, pa.array(texts_with[order], pa.int32())),
                listed(postings, pa.array(texts[sent], pa.int32())), listed(postings, pa.array(times[sent], pa.int32())),
                *(pa.nulls(BUCKETS, f.type) for f in list(_SPLIT)[6:])], schema=_SPLIT)
            whole = lambda values: listed([0, len(batch)], values)
            yield pa.record_batch([
                pa.array([base % BUCKETS], pa.int32()), pa.array([base], pa.int64()),
                *(pa.nulls(1, f.type) for f in list(_SPLIT)[2:6]),
                whole(batch.column(1)), whole(pa.array(sizes, pa.int64())), whole(pa.array(known))], schema=_SPLIT)
    return run


def _count(definition: str):
    """Arrow function: frequencies, sorted by bucket, to partial sums by text."""
    def run(batches):
        tokenizer, owner, length_of = _tokenizer(definition), None, {}
        for batch in batches:
            bucket, base, *lists = (batch.column(name) for name in _SPLIT.names)
            for i in range(len(batch)):
                pieces, texts_with, texts, times, doc_ids, n_bytes, n_tokens = (c[i].values for c in lists)
                first = base[i].as_py()
                if doc_ids is not None:
                    yield pa.record_batch([pa.array(range(first, first + len(doc_ids)), pa.int64()), doc_ids, n_bytes, n_tokens],
                                          schema=_SUMS)
                    continue
                if bucket[i].as_py() != owner:
                    owner, length_of = bucket[i].as_py(), {}
                pieces = pieces.to_pylist()
                new = [p for p in pieces if p not in length_of]
                length_of.update(zip(new, _lengths(tokenizer, new)))
                lengths = np.repeat(np.array([length_of[p] for p in pieces], np.int64), texts_with.to_numpy())
                sums = np.bincount(texts.to_numpy(), lengths * times.to_numpy()).astype(np.int64)
                at = np.flatnonzero(sums)
                none = pa.nulls(len(at), pa.int64())
                yield pa.record_batch([pa.array(at + first), none, none, pa.array(sums[at])], schema=_SUMS)
    return run


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Number of tokens of each of ``docs`` (doc_id, text): ``doc_id, n_bytes, n_tokens``.

    ``definition`` is the text of a byte-level BPE tokenizer's JSON file. Counts
    are those of encoding the text whole, without added begin or end tokens;
    strings of the file's special tokens count as one. Null counts as empty
    text: 0 bytes and 0 tokens. Every row, repeated or not, gives one row.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    split = rows.mapInArrow(_frequencies(definition), (
        "bucket int, base bigint, pieces array<string>, texts_with array<int>, texts array<int>, times array<int>, "
        "doc_ids array<bigint>, n_bytes array<bigint>, n_tokens array<bigint>"))
    sums = split.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _count(definition), "row bigint, doc_id bigint, n_bytes bigint, n_tokens bigint")
    return sums.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                                   F.sum("n_tokens").alias("n_tokens")).drop("row")
