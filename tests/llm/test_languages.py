"""Language identification: held-out accuracy, and texts without a language."""

from pyspark.sql import functions as F

from venuelens.llm import languages
from venuelens.llm.jobs import predicted_languages_job


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = predicted_languages_job(spark, sf001).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_clashing_columns(spark):
    labelled = spark.createDataFrame(
        [(i, "the cat and the dog", "en") for i in range(5)] + [(9, "le chat et le chien", "fr"), (10, None, "fr"),
                                                               (11, "ohne Etikett", None)],
        "doc_id long, text string, lang string")
    model = languages.fit(labelled)
    assert model.languages == ["en", "fr"]
    rows = [(1, None, "x"), (2, "", "x"), (3, "123 %%", "x"), (4, "the dog", "x"), (5, "le chien", "x"), (5, "le chien", "x"),
            (6, "the cat and " * 20000, "x")]
    got = languages.identify(spark.createDataFrame(rows, "doc_id long, text string, score string"), model)
    assert got.columns == ["doc_id", "text", "score", "lang_pred"]
    assert sorted((r.doc_id, r.lang_pred) for r in got.collect()) == [
        (1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "fr"), (5, "fr"), (6, "en")]


def test_no_labels_and_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = languages.fit(empty)
    assert languages.identify(empty, model).count() == 0
    one = spark.createDataFrame([(1, "hello")], "doc_id long, text string")
    assert languages.identify(one, model).select(F.col("lang_pred")).first()[0] == "und"
