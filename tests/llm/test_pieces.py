"""Segmentations against all ways to cut a text, and exact round trips."""

import os

import pytest
from pyspark.sql import functions as F

from dimforge.llm.pieces import Lattice, Vocabulary, decode, encode


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def every_cut(text, vocabulary, lattice):
    """All (score, ids) of a text by plain recursion."""
    known = {piece: (score, (i,)) for piece, score, i in vocabulary.pieces}
    if not text:
        return [(0.0, ())]
    out = []
    for end in range(1, len(text) + 1):
        head = text[:end]
        if head in known or end == 1:
            score, ids = known.get(head) or (lattice.unknown, tuple(vocabulary.byte_ids[b] for b in head.encode()))
            out += [(score + s, ids + rest) for s, rest in every_cut(text[end:], vocabulary, lattice)]
    return out


def test_n_best_equal_brute_force(spark, vocabulary):
    texts = ["the rain", "aaaaaa", "a  b", "▁x\n", "né\U0001F984", "on on on"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lattice = Lattice(vocabulary)
    for i, text in enumerate(texts):
        ways = {ids: score for score, ids in every_cut(" " + text, vocabulary, lattice)}
        got = encode(docs.where(F.col("doc_id") == i), vocabulary, n=6).orderBy("rank").collect()
        assert [r["score"] for r in got] == pytest.approx(sorted(ways.values(), reverse=True)[:6])
        assert len({tuple(r["ids"]) for r in got}) == len(got)
        for r in got:
            assert ways[tuple(r["ids"])] == pytest.approx(r["score"])
            assert r["exact"] and decode(r["ids"], vocabulary) == text


def test_whole_table_and_odd_rows(spark, vocabulary, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet").select("doc_id", "text", F.lit(1).alias("rank"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " "), (-4, "\n\n \t\r"), (-5, "x" * 50_000),
                                 (-6, "word " * 50_000), (-7, "<s></s><unk><0x41>"), (-7, "<s></s><unk><0x41>")],
                                "doc_id long, text string").withColumn("rank", F.lit(1))
    out = encode(docs.unionByName(odd), vocabulary, n=2, words_kept=1000).cache()
    assert out.where("not exact").count() == 0
    assert out.where("rank = 1").count() == docs.count() + odd.count()
    assert {r["doc_id"] for r in out.where("size(ids) = 0").collect()} == {-1, -2}
    assert encode(odd.limit(0), vocabulary).count() == 0


def test_many_equal_ways_end_soon():
    """A made-up vocabulary whose fractional scores make every cut of a run equally good."""
    pieces = [("a" * n, -0.1 * n, n) for n in range(1, 9)]
    lattice = Lattice(Vocabulary(pieces, [0] * 256, []))
    found = lattice.best("a" * 50_000, 3)
    assert [score for score, _ in found] == pytest.approx([-5000] * 3, rel=1e-5)
    assert len({tuple(ids) for _, ids in found}) == 3 and all(sum(ids) == 50_000 for _, ids in found)
