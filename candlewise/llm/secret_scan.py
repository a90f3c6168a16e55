"""Credentials in documents, told apart from copied examples by who else holds them.

A real credential stays with its owner; the one in a manual is pasted
everywhere. Every candidate in the corpus is reduced to a hash, and the distinct
repositories and owners that hold each hash are counted. That decides whether a
live-looking value is a credential or an example. It also lets the scan report
random-looking strings without any keyword beside them: they count when only one
owner has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewise.llm.spans import bind, match_spans, pieces, running
from candlewise.sources.workspace import materialize

#: Kind, pattern, group that holds the value, and the value's least length.
KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Random-looking strings without a keyword; reported only when one owner alone has them.
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: A value held by this many owners is a copied example.
COPIED_BY = 3
MASK = "[secret]"


#: Names, attributes and calls: what stands after "password =" in code. The last character is the one after the value.
CODE = r"^[A-Za-z_]\w*(\.[A-Za-z_]\w*)+[^\w.]?$|[(\[]$"
#: A single name as written in code, with underscores or inner capitals.
NAME = r"^([A-Za-z]*_[A-Za-z_]*|[a-z]+([A-Z][a-z]*)+)$"


def _varied(value: Column) -> Column:
    return (F.length(value) >= 16) & (F.size(F.array_distinct(F.split(value, ""))) >= 8)


def _looks_live(value: Column) -> Column:
    """Long and varied enough to have been generated."""
    return _varied(value) & value.rlike("[0-9]")


def _assigned_live(span: Column) -> Column:
    """Whether an assigned value is a credential and not code.

    People choose passwords, so after those keywords any quoted value counts,
    and an unquoted one with a digit or of a passphrase's length. Tokens and
    keys are generated and must be long.
    """
    value, match = span["value"], span["match"]
    chosen = match.rlike("(?i)^(pass|secret)")
    quoted = F.substring(match, F.length(match) - F.length(value), F.lit(1)).isin("'", '"')
    code = F.concat(value, span["after"]).rlike(CODE)
    plain = ~code & (value.rlike("[0-9]") | (_varied(value) & ~value.rlike(NAME)))
    return _looks_live(value) | (quoted & (chosen | _varied(value))) | (chosen & plain)


def _candidates(text: Column) -> Column:
    """All candidates as array<struct<start, kind, end, hash, live, apart>>, in order.

    ``kind`` is the place in KINDS, or after them. ``apart`` is whether no
    candidate of KINDS overlaps this one; those themselves are always apart.
    """
    # Access keys have a form of their own that nothing else has.
    judges = {"assign": _assigned_live, "access": lambda s: F.lit(True)}

    def found(kind: int, pattern: str, group: int, least: int) -> Column:
        live = judges.get(KINDS[kind][0] if kind < len(KINDS) else "", lambda s: _looks_live(s["value"]))
        spans = F.filter(match_spans(text, F.lit(pattern), group), lambda s: F.length(s["value"]) >= least)
        return F.when(text.rlike(pattern), F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"),
            F.xxhash64(s["value"]).alias("hash"), live(s).alias("live"))))

    mixed = r"(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
    parts = [found(i, *rest) for i, (_, *rest) in enumerate(KINDS)]
    parts.append(found(len(KINDS), OPAQUE.replace("[A-Za-z0-9+/_-]{20,}", mixed + "[A-Za-z0-9+/_-]{20,}"), 0, 20))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,hash:bigint,live:boolean>>")
    return bind(F.array_sort(F.concat(*(F.coalesce(p, none) for p in parts))), _told_apart)


def _told_apart(found: Column) -> Column:
    """``found``, sorted by start and kind, with ``apart``."""
    known = lambda s: s["kind"] < len(KINDS)
    reached = running(F.transform(found, lambda s: F.when(known(s), s["end"]).otherwise(0)), F.greatest)
    following = F.reverse(running(F.reverse(F.transform(found, lambda s: F.when(known(s), s["start"]).otherwise(2**31 - 1))), F.least))
    return F.transform(F.arrays_zip(found.alias("s"), reached.alias("reached"), following.alias("following")), lambda x: F.struct(
        *(x["s"][c].alias(c) for c in ("start", "kind", "end", "hash", "live")),
        (known(x["s"]) | ((x["reached"] <= x["s"]["start"]) & (x["following"] >= x["s"]["end"]))).alias("apart")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in each of ``docs`` (doc_id, repository, owner, text).

    Returns ``doc_id, findings``, one row for each row. Findings are structs of
    kind, start, end (code points, end exclusive), owners and repositories that
    hold the value, and a verdict: ``copied`` when ``COPIED_BY`` owners have it,
    else ``live`` when it looks like a credential, else ``plain``. They are ordered by
    start and then by kind. ``opaque`` findings overlap no other and are always
    live and of one owner. A null or empty text has no findings. A null owner or
    repository counts as one more of its kind. Repeated rows each give a row and
    don't raise the counts.
    """
    scanned = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("repository").alias("repository"),
        F.xxhash64("owner").alias("owner"), _candidates(F.coalesce("text", F.lit(""))).alias("found")), "secret-candidates")
    each = scanned.select("row", "repository", "owner", F.inline("found"))
    spread = (each.groupBy("hash", "owner", "repository").agg(F.lit(1)).groupBy("hash", "owner").agg(F.count("*").alias("n"))
              .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")))
    verdict = F.when(F.col("owners") >= COPIED_BY, "copied").when(F.col("live"), "live").otherwise("plain")
    kind = F.element_at(F.array(*(F.lit(k) for k, *_ in KINDS), F.lit("opaque")), F.col("kind") + 1)
    judged = (each.join(spread, "hash").where((F.col("kind") < len(KINDS)) | (F.col("live") & F.col("apart") & (F.col("owners") == 1)))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "start", F.col("kind").alias("place"), "end", kind.alias("kind"), "owners", "repositories",
                  verdict.alias("verdict")))).alias("all")))
    findings = F.transform("all", lambda f: F.struct(*(f[c].alias(c) for c in (
        "kind", "start", "end", "owners", "repositories", "verdict"))))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,owners:bigint,repositories:bigint,verdict:string>>")
    return scanned.select("row", "doc_id").join(judged.select("row", findings.alias("findings")), "row", "left").select(
        "doc_id", F.coalesce("findings", none).alias("findings"))


def mask_secrets(text: Column, findings: Column) -> Column:
    """``text`` with ``MASK`` for every live finding, and once for those that overlap. Null findings change nothing."""
    live = F.array_sort(F.transform(F.filter(findings, lambda f: f["verdict"] == "live"), lambda f: F.struct(
        f["start"].alias("start"), f["end"].alias("end"))))

    def masked(spans: Column) -> Column:
        # Text is kept from the farthest end so far to the next start.
        reached = F.concat(F.array(F.lit(0)), running(F.transform(spans, lambda s: s["end"]), F.greatest))
        starts = F.array_append(F.transform(spans, lambda s: s["start"]), F.length(text))
        kept = F.filter(F.arrays_zip(reached.alias("start"), starts.alias("end")), lambda k: k["start"] <= k["end"])
        return F.array_join(pieces(text, kept), MASK)

    return F.when(F.exists(findings, lambda f: f["verdict"] == "live"), bind(live, masked)).otherwise(text)
