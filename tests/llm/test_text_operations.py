"""Operations on document texts against plain Python versions, on given and on odd rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewise.llm import jobs
from candlewise.llm.byte_bpe import ASCII_PRE_TOKEN, PRE_TOKEN, ByteBpe, decode_ids, encode_texts
from candlewise.llm.decontaminate import find_leaks
from candlewise.llm.language_id import identify_language
from candlewise.llm.language_model import score_texts
from candlewise.llm.licenses import find_licenses
from candlewise.llm.secret_scan import find_secrets, mask_secrets
from candlewise.llm.token_counts import count_tokens
from sample_tables import data_dir

SCALES = ["sf0.001", "odd"]
UNSPACED_CHARACTER = "[\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FFF\u0E01-\u0E3A\u0E40-\u0E4E]"
WORD = f"{UNSPACED_CHARACTER}|[a-zA-Z0-9é。]+"
# Made up for these tests: credentials, control strings and corrupted texts.
ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", "A.", "é", "\x00\x00b", "'s 's it's 're'll", "x" * 5000, " " * 3000 + "end", "ab " * 4000,
    "token = abcdefgh12345678 TOKEN:'q' secret=token=abcdef", "𝒳😀 token=ABCdef123456 \U0001F600 0123456789abcdef0123456789abcdef",
    "AKIA" + "Q" * 15 + " AKIA" + "Q" * 16, "<|endoftext|>a<|endoftext|><|endoftext|> b", "MIT License, mit-license; the MIT license",
    "GNU General Public License version 3 or later", "日本語 テキスト と English", " \u0085 　x  \r\n\r\n y", "123 456 ...!!! ½ ²",
    "ordinary words stand here and nothing else does", "MIT license\u0085", "the apache license\u2028",
]


@pytest.fixture(scope="module", params=[*SCALES, "made"])
def docs(request, spark):
    if request.param != "made":
        return spark.read.parquet(f"{data_dir(request.param)}/documents.parquet")
    rows = [(i, t, "en" if i % 2 else None, None if i == 5 else f"s{i % 4}", i, i, "x") for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[-3:])]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, words string")


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


@pytest.fixture
def read(monkeypatch, docs):
    monkeypatch.setattr(jobs, "read_table", lambda spark, folder, name: docs)


def by_doc(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_secrets(spark, docs, texts, read):
    assign = re.compile(r"""((?a:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = ["assign", "access", "hex"]
    got = by_doc(jobs.secrets_job(spark, ""))
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        row, base = got[doc], ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest(), (doc, base, row.spans)
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == i for _, k, _ in spans) for i in range(3)]
        assert set(base.split(",")) <= set(row.spans.split(","))


def test_encoding_equals_the_library(spark, docs, texts, read):
    tokenizer = Tokenizer.from_str(jobs.tokenizer_definition())
    digests, counts = by_doc(jobs.round_trip_job(spark, "")), by_doc(jobs.token_counts_job(spark, ""))
    assert digests.keys() == counts.keys() == texts.keys()
    for doc, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert digests[doc][1:] == (len(ids), hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest(),
                                    hashlib.sha256(decoded.encode()).hexdigest()), (doc, text[:80])
        assert counts[doc][1:] == (len(text.encode()), len(ids), len(ids) > 1024), (doc, text[:80])


def test_ids_decode_to_the_text(docs, texts):
    encoded = encode_texts(docs, jobs.tokenizer_definition())
    assert encoded.where("not exact").isEmpty()
    assert {r.doc_id: r.text for r in decode_ids(encoded, jobs.tokenizer_definition()).collect()} == texts


def test_licenses(spark, texts, read):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    got = by_doc(jobs.licenses_job(spark, ""))
    for doc, text in texts.items():
        words = word.findall(text.translate(lower))
        found = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
        row, places = got[doc], [i for i, _ in found]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))), doc
        assert {x for _, x in found} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_text_scores(spark, texts, read):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {d: [*re.findall(r"[^\x20\x09-\x0D]+", t.translate(lower)), None] for d, t in texts.items()}
    held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in texts}
    count = Counter(w for d, ws in tokens.items() if not held[d] for w in ws)
    total = sum(count.values())
    got = by_doc(jobs.text_scores_job(spark, ""))
    for doc, words in tokens.items():
        row = got[doc]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[doc], len(words), sum(w in count for w in words), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_odd_rows_get_a_language(spark, texts, read):
    got = by_doc(jobs.languages_job(spark, ""))
    for doc, text in texts.items():
        assert (got[doc].lang_pred == "und") == (not any(c.isalpha() for c in text)), (doc, text[:50])
        assert 0 <= got[doc].score <= 1


def test_languages_of_held_out_documents(spark):
    folder = data_dir()
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "n_chars")
    held = jobs.languages_job(spark, folder).where("held_out").join(truth, "doc_id")
    right, rows, rejected = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"),
                                     F.sum(F.col("rejected").cast("int"))).first()
    assert right > 0.98 and rows > 200 and rejected == 0


def test_text_unlike_any_language_is_rejected(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet")
    strange = spark.createDataFrame([(1, "Съешь же ещё этих мягких французских булок да выпей чаю " * 5)], "doc_id bigint, text string")
    assert identify_language(strange, docs).first().rejected


def test_copies_do_not_crowd_out_a_language(spark):
    # Nearly all rows are copies of a few English texts.
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet").where("length(text) > 300").select("text", "lang")
    few = docs.where("lang = 'en'").orderBy("text").limit(5)
    labelled = docs.where("lang <> 'en'").unionAll(few.crossJoin(spark.range(8000)).select("text", "lang"))
    rows = docs.where("lang = 'en'").limit(100).select(F.monotonically_increasing_id().alias("doc_id"), "text")
    named = identify_language(rows, labelled).groupBy("lang_pred").count().collect()
    assert {r.lang_pred: r["count"] for r in named}.get("en", 0) >= 95, named


def test_a_likelier_text_scores_higher(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet").where("lang = 'en'")
    text = "the thing is here and the other is there"
    rows = spark.createDataFrame([(1, text), (2, text[::-1]), (3, None)], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in score_texts(rows, docs).collect()}
    assert score[2] < score[1] < score[3] < 0


def test_word_order_counts(spark):
    # All words begin and end alike, so only whole words tell the orders apart.
    training = spark.createDataFrame([("abba acca adda aeea",), ("acca abba aeea adda",)] * 3, "text string")
    rows = spark.createDataFrame([(1, "abba acca adda aeea"), (2, "aeea acca adda abba"), (3, "abba acca aeea adda")], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in score_texts(rows, training).collect()}
    assert score[1] > score[3] + 0.1 > score[2] + 0.2


def test_leaks_with_changed_words_are_found(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    words = item.split()
    edited = [*words[:4], "changed", *words[5:9], "added", *words[9:12], *words[13:]]
    too_far = ["x" if i % 3 == 0 else w for i, w in enumerate(words)]
    texts = [item, "before it, " + item.upper().replace(" ", "; ") + " after", " ".join(edited), " ".join(too_far), " ".join(words[::-1]), None, "",
             "far " * 40000 + item]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id bigint, text string, item_id string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    got = {r.doc_id: r[1:] for r in find_leaks(docs, items).collect()}
    assert got == {0: (7, 0, 0, 15, 3), 1: (7, 0, 2, 17, 3), 2: (7, 3, 0, 15, 3), 7: (7, 0, 40000, 40015, 3)}


def test_leaks_equal_a_plain_edit_distance_search(spark):
    draw = random.Random(8)
    vocabulary = [" one", " two", " Three", " four", " é5", "日", "本", "語", "の", "ไ", "ト"]
    made = lambda n: "".join(draw.choices(vocabulary, k=n))
    items = [made(draw.randrange(1, 30)) for _ in range(25)] + ["これは日本語の問題です", "今日は", "one two three four"]

    def altered(text):
        words = re.findall(WORD, text)
        for _ in range(draw.randrange(1 + len(words) // 4)):
            at = draw.randrange(len(words))
            words[at:at + draw.randrange(2)] = draw.choices(vocabulary, k=draw.randrange(2))
        return " ".join(words)

    texts = [made(draw.randrange(20)) + ", " + altered(draw.choice(items)) + " " + made(draw.randrange(20)) for _ in range(80)]
    texts.append("前の文。これは日本語の問題です。次の文")
    want = {}
    for i, item in enumerate(items):
        words = re.findall(WORD, item.lower())
        if len(words) - len(re.findall(UNSPACED_CHARACTER, item)) / 2 < 5:
            continue
        for doc, text in enumerate(texts):
            # Distance of the item's first words to the nearest stretch that ends at each word of the text.
            row, best = list(range(len(words) + 1)), len(words)
            for word in re.findall(WORD, text.lower()):
                after = [0]
                for k, own in enumerate(words):
                    after.append(min(row[k] + (own != word), row[k + 1] + 1, after[k] + 1))
                row, best = after, min(best, after[-1])
            if best <= int(0.2 * len(words)):
                want[doc, i] = best
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id): r.distance for r in found.collect()} == want
    assert want[len(texts) - 1, 25] == 0 and len(want) > 60


def test_given_leaks_are_found(spark):
    folder = data_dir()
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    exact = {d.doc_id for d in docs if any(i in (d.text or "") for i in items)}
    assert exact and {r.doc_id for r in jobs.leaks_job(spark, folder).collect()} == exact


def test_who_holds_a_secret_decides(spark):
    # Made-up credentials: one pasted by many owners, one of a single owner, one without a keyword.
    copied, own, bare = "a1b2c3d4e5f60718a9b0", "0f1e2d3c4b5a69788796", "Zk3v9QpT7xLw2RsB8nYd"
    rows = [(i, i, f"o{i}", f"password={copied}") for i in range(4)] + [(9, 9, "o9", f"token: '{own}' and {bare}."), (10, 10, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, repository bigint, owner string, text string")
    found = find_secrets(docs)
    got = {r.doc_id: [(f.kind, f.owners, f.verdict) for f in r.findings] for r in found.collect()}
    assert got[0] == [("assign", 4, "copied")] and got[10] == []
    assert got[9] == [("assign", 1, "live"), ("opaque", 1, "live")]
    masked = docs.join(found, "doc_id").select("doc_id", mask_secrets(F.col("text"), F.col("findings")).alias("t"))
    assert {r.doc_id: r.t for r in masked.where("doc_id > 2").collect()} == {
        3: f"password={copied}", 9: "[secret]' and [secret].", 10: None}


def test_short_passwords_are_live_and_code_is_not(spark):
    # Made-up credentials, each of one owner.
    live = ['password = "Winter2024x"', "passwd: hunter22", 'secret="swordfish"', "password: correct-horse-battery-staple",
            "PASSWORD=correcthorsebatterystaple", "token = 'correct-horse-battery-staple'", "AKIA" + "QWERTYUIOPASDFGH", "password: Summer2023z."]
    code = ["token = request.headers", "password = os.environ['X']", "password = sha256(text)", "secret = self.settings.secret_value",
            "password = user_supplied_password", "password = currentUserPassword;", "token = currenttoken"]
    docs = spark.createDataFrame([(i, i, f"o{i}", t) for i, t in enumerate(live + code)], "doc_id bigint, repository bigint, owner string, text string")
    got = {r.doc_id: [f.verdict for f in r.findings] for r in find_secrets(docs).collect()}
    assert got == {i: ["live" if i < len(live) else "plain"] for i in range(len(live + code))}


def test_stronger_license_signature_wins(spark):
    texts = ["Licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: Apache-2.0", "No licence here",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: {d.label for d in r.detections} for r in find_licenses(docs).collect()}
    assert got == {0: {"gpl-3.0"}, 1: {"apache-2.0"}, 2: set(), 3: {"mit"}}


def test_notices_without_the_word_license_are_found(spark):
    notices = {
        "Released under the GNU GPL v3.": "gpl-3.0", "GPLv2 or later": "gpl-2.0-or-later", "GNU LGPL v2.1": "lgpl", "GNU AGPL v3": "agpl-3.0",
        "Creative Commons Attribution 4.0 International": "cc-by", "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        "CC0 1.0 Universal Public Domain Dedication": "cc0-1.0", "MIT No Attribution": "mit-0", "2-clause BSD": "bsd-2-clause",
        "ASL 2.0": "apache-2.0", "This product includes software developed by the Apache Group": "apache-1.0",
        "Expat License": "mit", "Zero-Clause License": "0bsd", "Internet Systems Consortium license": "isc"}
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id bigint, text string")
    got = {r.doc_id: {d.label for d in r.detections} for r in find_licenses(docs).collect()}
    assert [label in got[i] for i, label in enumerate(notices.values())] == [True] * len(notices), got


def test_ascii_texts_split_alike():
    draw = random.Random(9)
    texts = ["".join(draw.choices([*map(chr, range(128)), " ", " ", "'s", "'ll", "ab", "12"], k=60)) for _ in range(20000)]
    assert all(ASCII_PRE_TOKEN.findall(t) == PRE_TOKEN.findall(t) for t in texts)


def test_lookahead_makes_windows_exact():
    bpe = ByteBpe(jobs.tokenizer_definition())
    tokenizer = Tokenizer.from_str(jobs.tokenizer_definition())
    words = "internationalisationthereforeandwithoutabcabcabab" * 60
    for text in (words, "a" * 3001, words[::-1], "=-" * 2000 + "=" * 999):
        assert len(text) > 2 * bpe.lookahead
        assert list(bpe.transduce(text.encode())) == tokenizer.encode(text, add_special_tokens=False).ids


def test_merging_looks_up_changed_pairs_only():
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

    bpe, tokenizer = ByteBpe(jobs.tokenizer_definition()), Tokenizer.from_str(jobs.tokenizer_definition())
    bpe.rank = Counted(bpe.rank)
    draw = random.Random(4)
    for size in [*range(1, 40), 400]:
        word = "".join(draw.choices("etaoinshr", k=size))
        bpe.rank.lookups = 0
        assert list(bpe.transduce(word.encode())) == tokenizer.encode(word, add_special_tokens=False).ids
        assert bpe.rank.lookups <= 3 * size


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    definition = jobs.tokenizer_definition()
    for df in (find_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text")), identify_language(docs, docs), score_texts(docs, docs),
               count_tokens(docs, definition), encode_texts(docs, definition), find_licenses(docs),
               find_secrets(docs.selectExpr("doc_id", "doc_id as repository", "source as owner", "text"))):
        assert df.collect() == []
