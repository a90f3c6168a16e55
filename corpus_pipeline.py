"""From raw documents to encoded training text, in stages that each write their result.

Every stage gets what the one before it kept. All but the last return the
columns of ``documents``. Stages set how much text Python workers get at once, for
the whole session, unless it has a setting of its own.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewise.llm.byte_bpe import encode_texts
from candlewise.llm.decontaminate import find_leaks
from candlewise.llm.jobs import tokenizer_definition
from candlewise.llm.language_id import identify_language
from candlewise.llm.near_duplicates import near_duplicates
from candlewise.llm.secret_scan import find_secrets, mask_secrets
from candlewise.sources.tables import read_table
from candlewise.sources.workspace import materialize


#: Rows or findings that are sent to every task, some megabytes.
SENT = 1_000_000
#: Text that a Python worker gets at once. Spark's own limit counts rows, however long they are.
#: Word hashes and their temporary arrays take some 15 times as much, and workers keep that for later stages.
BATCH = "1m"


def _limit_batches(spark: SparkSession) -> None:
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, BATCH)


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number for each row (row, document), and what the operators read of them.

    Decisions are made for rows, so it doesn't matter whether a doc_id is null or repeated. The
    number is a hash of the row's place in its file, which is the same at each reading; rows that
    don't come straight from Parquet files are written first. The document stays whole in a
    column of its own, where no other column's name can clash.
    """
    _limit_batches(docs.sparkSession)
    place = lambda df: F.xxhash64(*(df.metadataColumn("_metadata")[part] for part in ("file_path", "row_index"))).alias("row")
    whole = F.struct(*docs.columns).alias("document")
    try:
        rows = docs.select(place(docs), whole)
    except AnalysisException:
        written = materialize(docs, "documents")
        rows = written.select(place(written), whole)
    return rows, rows.select(F.col("row").alias("doc_id"), *(F.col("document")[c].alias(c) for c in ("text", "lang", "source")))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` but for those whose number is in ``dropped`` (doc_id)."""
    dropped = materialize(dropped.select(F.col("doc_id").alias("row")).distinct(), "dropped-rows")
    sent = F.broadcast(dropped) if dropped.count() <= SENT else dropped
    return rows.join(sent, "row", "left_anti").select("document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters, null and empty ones too, and those unlike any labelled language.

    Repeated rows are all kept or all dropped. An empty table stays empty.
    """
    rows, read = _numbered(docs)
    return _without(rows, identify_language(read, read).where("rejected"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, and so one of repeated rows.

    Texts without words, null ones too, are copies of nothing and stay.
    """
    rows, read = _numbered(docs)
    return _without(rows, near_duplicates(read).where("not kept"))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table; null texts hold none."""
    rows, read = _numbered(docs)
    return _without(rows, find_leaks(read, read_table(spark, sf_dir, "benchmark")))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces live credentials in the texts; ``n_chars`` follows. Every row stays, null texts unchanged."""
    rows, read = _numbered(docs)
    found = find_secrets(read.select("doc_id", F.col("doc_id").alias("repository"), F.col("source").alias("owner"), "text"))
    live = materialize(found.where(F.exists("findings", lambda f: f["verdict"] == "live")).select(F.col("doc_id").alias("row"), "findings"), "live-secrets")
    size = live.agg(F.coalesce(F.sum(F.size("findings")), F.lit(0))).first()[0]
    live = F.broadcast(live) if size <= SENT // 10 else live
    text = F.col("document.text")
    masked = rows.join(live, "row", "left").withColumn("masked", mask_secrets(text, F.col("findings")))
    changed = F.col("findings").isNotNull()
    new = {"text": F.when(changed, F.col("masked")).otherwise(text),
           "n_chars": F.when(changed, F.length("masked").cast("bigint")).otherwise(F.col("document")["n_chars"]) if "n_chars" in docs.columns else None}
    return masked.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def encode_and_verify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text and whether they decode to it: ``doc_id, n_tokens, ids, exact``. Null texts count as empty."""
    _limit_batches(spark)
    return encode_texts(docs, tokenizer_definition())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked_benchmarks),
    ("secrets", mask_live_secrets),
    ("encoding", encode_and_verify),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``sf_dir`` and returns the encoded texts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
