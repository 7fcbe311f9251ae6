"""Repeated passages against a plain dictionary of windows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from dimforge.llm.repeats import _repeated_chunks, documents_without_repeats, remove_repeats


def brute(rows, window=13):
    split = {i: re.findall("[^\x20\x09-\x0d]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(split, reverse=True):
        for a in range(len(split[i]) - window + 1):
            first[tuple(split[i][a:a + window])] = i
    out = {}
    for i, words in split.items():
        gone = {b for a in range(len(words) - window + 1) if first[tuple(words[a:a + window])] < i
                for b in range(a, a + window)}
        out[i] = (len(words), len(gone), " ".join(w for b, w in enumerate(words) if b not in gone))
    return out


def test_whole_table(spark, tables_root):
    path = f"{tables_root}/sf0.01"
    want = brute([tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()])
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"])
           for r in documents_without_repeats(spark, path).collect()}
    assert got == {i: (n, k, hashlib.sha256(t.encode()).hexdigest()) for i, (n, k, t) in want.items()}
    assert any(k for _, k, _ in got.values())


@pytest.mark.parametrize("subtree_windows", [1, 10_000])
def test_odd_rows(spark, subtree_windows):
    draw = random.Random(8)
    word = lambda: draw.choice("abcdé")
    passages = [" ".join(word() for _ in range(20)) for _ in range(6)]
    rows = [(i, "  ".join(draw.choice(passages) if draw.random() < .3 else word() for _ in range(12)))
            for i in range(150)]
    rows += [(200, None), (201, ""), (202, "\t\n"), (203, "x " * 12), (204, "x " * 13), (205, "x " * 40_000),
             (206, rows[0][1]), (207, "a b " * 14), (208, "a b " * 13)]
    frame = (spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
             .withColumn("gram", F.lit(1)).withColumn("start", F.lit("x")))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeats(frame, subtree_windows=subtree_windows).collect()}
    assert got == brute(rows)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_neighbouring_nodes_make_one_span(spark):
    chunks = spark.createDataFrame([(1, 0, [1, 2, 3, 4, 5]), (2, 7, [9, 2, 3, 4, 8, 5]), (3, 0, [9, 2, 3, 4, 8, 5]), (4, 0, [6])],
                                   "doc_id long, start long, nodes array<long>")
    got = sorted(tuple(r) for r in _repeated_chunks(chunks, 13).collect())
    assert got == [(2, 8, 23), (2, 12, 25), (3, 0, 18)]
