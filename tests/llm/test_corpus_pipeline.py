"""The whole pipeline on a small table with made-up rows for every stage."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from dimforge.llm.pieces import Vocabulary, decode


def test_every_stage_takes_effect(spark, tables_root, scratch_dir):
    source = f"{tables_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    item = spark.read.parquet(f"{source}/benchmark.parquet").orderBy("item_id").first()["text"]
    text = "a long enough text with words that no other document of this table has in it at all"
    odd = [(-9, None, None), (-8, "12 34", "en"), (-7, text, "en"), (-6, text + " .", "en"), (-5, "So: " + item, "en"),
           (-4, "Write to bo.li@example.edu, the office is open on all days", "en")]
    made_up = spark.createDataFrame(odd, "doc_id long, text string, lang string").select(
        "doc_id", "text", "lang", F.lit("made up").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs.unionByName(made_up).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{source}/benchmark.parquet").write.parquet(f"{scratch_dir}/benchmark.parquet")
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = corpus_pipeline.run(spark, scratch_dir).collect()
    rows = {r["doc_id"]: decode(r["ids"], vocabulary) for r in encoded}
    best = {r["rank"]: r for r in encoded if r["doc_id"] == -7}
    assert sorted(best) == [1, 2, 3] and len({tuple(r["ids"]) for r in best.values()}) == 3
    assert {decode(r["ids"], vocabulary) for r in best.values()} == {text}
    assert best[1]["score"] >= best[2]["score"] >= best[3]["score"]
    assert {i for i in rows if i < 0} == {-7, -4}
    assert "bo.li@" not in rows[-4] and rows[-4].startswith("Write to ") and rows[-7] == text
    assert len(rows) > 0.7 * docs.count()
