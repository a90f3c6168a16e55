"""The stages of the corpus pipeline, each on what the one before kept."""

import pyarrow as pa
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from sample_tables import data_dir


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {"start": docs.count()}
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    for name, stage in STAGES:
        out = f"{scratch}/{name}"
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
        kept[name] = docs.count()
        assert name == STAGES[-1][0] or docs.columns == columns
        if name == "decontamination":
            assert not any(i in r.text for r in docs.collect() for i in items)
    assert docs.where("not exact").isEmpty()
    assert kept["start"] == kept["language_id"] > kept["near_duplicates"] > kept["decontamination"] == kept["encoding"] > 150, kept


def test_odd_rows_and_clashing_columns(spark, monkeypatch):
    # Made up: a credential of one owner, repeated rows, missing values and columns with the names that the stages use.
    words = " ".join(f"{w} is the {v} of it and was there" for w, v in zip("house river table window garden".split(), "name place part end side".split()))
    secret = words[:150] + " password = 'Winter2024x' " + words[150:][::-1]
    rows = [(1, words, "en", "a"), (1, words, "en", "a"), (None, words, "en", "a"), (None, secret, "en", "b"), (2, None, "en", None), (None, "", None, "c"), (1, "...", None, "a")]
    docs = spark.createDataFrame([(*r, 0, "x", "y", 1, "z") for r in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, findings string, masked string, row int, document string")
    stages = dict(STAGES)
    monkeypatch.setattr("corpus_pipeline.read_table", lambda *_: spark.createDataFrame([(1, words)], "item_id bigint, text string"))
    run = lambda name: stages[name](spark, docs, "")
    assert run("language_id").count() == 4
    kept = run("near_duplicates")
    assert kept.columns == docs.columns and [r.text for r in kept.collect()].count(words) == 1 and kept.count() == 5
    assert run("decontamination").where(F.col("text") == words).isEmpty()
    masked = run("secrets").collect()
    assert len(masked) == 7 and not any("Winter2024x" in (r.text or "") for r in masked)
    assert all((r.findings, r.masked, r.row, r.document) == ("x", "y", 1, "z") for r in masked)
    assert [r.n_chars for r in masked if "[secret]" in (r.text or "")] == [len(r.text) for r in masked if "[secret]" in (r.text or "")]
    assert run("encoding").count() == 7
    for name, stage in STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_workers_get_about_a_megabyte_of_text_at_once(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    dict(STAGES)["encoding"](spark, spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), "")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes], pa.int64())], ["size"])

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    found = [r.size for r in texts.mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) >= 4_000_000 and max(found) <= 1_300_000, found
