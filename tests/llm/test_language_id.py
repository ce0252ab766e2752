"""Language identification: held-out accuracy on the given documents, and odd rows."""

from pyspark.sql import functions as F

from strata.llm import language_id


def test_held_out_accuracy(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, base).join(labels, "doc_id").where("held_out AND lang IS NOT NULL")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 2000 and right / total > 0.97


def test_odd_rows(spark):
    # Made-up rows: no text, no letters, invalid labels, a very long text, clashing column names.
    rows = [(i, "the and of " * 30, "en", "x") for i in range(20)] + [(i + 50, "der die und " * 30, "de", "x") for i in range(20)]
    rows += [(None, None, None, None), (1, "", "en", None), (2, "12 !?", "de", "y"), (3, "und die der " * 50_000, None, "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    network = language_id.fit(documents)
    found = documents.select("text", language_id.predicted_language(network, F.col("text")).alias("p")).select("text", "p.*").collect()
    assert all(0 <= r["score"] <= 1 for r in found)
    by_text = {(r["text"] or "")[:8]: r["lang_pred"] for r in found}
    assert by_text[""] == by_text["12 !?"] == "und" and by_text["und die "] == "de" and by_text["the and "] == "en"
    kept = language_id.keep_known_languages(documents)
    assert kept.columns == documents.columns and kept.count() == 41


def test_without_labels_everything_is_undetermined(spark):
    documents = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.fit(documents).predict(["some text"]) == [("und", 0.0)]


def test_without_labels_every_document_with_a_letter_stays(spark):
    rows = [(1, "some text", None), (2, "ein Text", None), (3, "12 !?", None), (4, None, None), (5, "", None), (None, "é", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in language_id.keep_known_languages(documents).collect()} == {1, 2, None}
