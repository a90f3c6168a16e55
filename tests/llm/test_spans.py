"""Places of matches, masking and suppression against plain Python versions, also where one text has very many."""

import random
import re

from pyspark.sql import functions as F

from candlewise.llm.licenses import _unsuppressed, find_licenses
from candlewise.llm.secret_scan import MASK, find_secrets, mask_secrets
from candlewise.llm.spans import match_spans, pieces, running


def test_running_sums(spark):
    lists = [[], [5], [1, 2], list(range(10)), [3, -1] * 500, None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, x array<int>")
    got = {r.i: r.s for r in rows.select("i", running(F.col("x"), lambda a, b: a + b).alias("s")).collect()}
    assert got == {i: x and [sum(x[:k + 1]) for k in range(len(x))] for i, x in enumerate(lists)}


def test_places_equal_those_of_a_plain_search(spark):
    draw = random.Random(5)
    texts = ["", "ab", "xab", "abab", *("".join(draw.choices("abé𝒳 \n", k=draw.randrange(4000))) for _ in range(30))]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = rows.select("i", match_spans(F.col("text"), F.lit("a(b+)"), 1).alias("found"), "text")
    for i, spans, parts in found.select("i", "found", pieces(F.col("text"), F.col("found"))).collect():
        want = list(re.finditer("a(b+)", texts[i]))
        assert [tuple(s) for s in spans] == [(m.start(), m.end(), m[0], m[1], "" if texts[i][m.end():].startswith("ab") else texts[i][m.end():m.end() + 1])
                                             for m in want]
        assert parts == [m[0] for m in want]


def test_weaker_detections_inside_others_go(spark):
    draw = random.Random(6)
    made = [[(a := draw.randrange(30), a + draw.randrange(1, 12), f"l{k}", draw.randrange(1, 5)) for k in range(draw.randrange(25))] for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(made)), "i int, found array<struct<start:int,end:int,label:string,priority:int>>")
    inside = lambda d, e: e[0] <= d[0] and d[1] <= e[1] and (e[3] > d[3] or (e[3] == d[3] and e[1] - e[0] > d[1] - d[0]))
    for i, kept in rows.select("i", _unsuppressed(F.col("found"))).collect():
        assert sorted(map(tuple, kept)) == sorted(d for d in made[i] if not any(inside(d, e) for e in made[i])), made[i]


def test_overlapping_secrets_are_masked_once(spark):
    live = [(3, 9, "live"), (5, 12, "live"), (5, 6, "live"), (12, 14, "live"), (20, 22, "plain"), (30, 40, "live")]
    text = "".join(chr(200 + i) for i in range(40))
    rows = spark.createDataFrame([(text, live), (text, None), (text, []), (None, None)], "text string, f array<struct<start:int,end:int,verdict:string>>")
    masked = text[:3] + MASK + MASK + text[14:30] + MASK
    assert [r[0] for r in rows.select(mask_secrets(F.col("text"), F.col("f"))).collect()] == [masked, text, text, None]


def test_a_text_with_very_many_matches(spark):
    # Made-up credentials, all different, and a long list of licence notices.
    n = 50_000
    keys = "\n".join(f"password = 'Zk3v{i:08d}Qx'" for i in range(n))
    docs = spark.createDataFrame([(1, 1, "o", keys), (2, 2, "o", "released under the MIT license. " * n)], "doc_id bigint, repository bigint, owner string, text string")
    secrets = find_secrets(docs)
    masked = docs.join(secrets, "doc_id").where("doc_id = 1").select(mask_secrets(F.col("text"), F.col("findings"))).first()[0]
    assert masked == "\n".join([f"{MASK}'"] * n)
    phrases = find_licenses(docs).where("doc_id = 2").first().phrases
    assert [p.start for p in phrases] == list(range(3, 5 * n, 5))
