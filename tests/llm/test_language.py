"""Language identification: held-out accuracy and odd rows."""

from pyspark.sql import functions as F

from dimforge.llm import language
from dimforge.llm.language import codewords, fit, identify, keep_identified

SCHEMA = "doc_id long, text string, lang string"


def test_held_out_accuracy(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet")
    found = language.document_languages(spark, f"{tables_root}/sf0.01")
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 100 and found.count() == docs.count()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "de"),
            (4, "the end", None), (5, "123 ... !", "en"), (6, "", "en"), (7, "und die " * 60_000, None),
            (8, "\ud800 the".encode("utf-8", "replace").decode(), None), (1, "the cat and the dog", "en")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x")).withColumn("lang_pred", F.lit(1))
    model = fit(docs)
    out = identify(docs, model).collect()
    got = {r["doc_id"]: r["lang_pred"] for r in out}
    assert got == {1: "en", 2: "de", 3: "und", 4: "en", 5: "und", 6: "und", 7: "de", 8: "en"}
    assert len(out) == len(rows) and all(0 <= r["score"] <= 1 for r in out)
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 2, 4, 7, 8}


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    docs = spark.createDataFrame([(1, "word", "en")], SCHEMA)
    assert identify(docs, fit(empty)).first()["lang_pred"] == "und"
    assert identify(docs, fit(docs)).first()["lang_pred"] == "en"
    assert identify(empty, fit(docs)).count() == 0


def test_codewords_differ():
    for n in (2, 3, 4, 5, 6, 17):
        code = codewords(n)
        assert len({tuple(row) for row in code}) == n
        assert all(len(set(code[:, b])) == 2 for b in range(code.shape[1]))
