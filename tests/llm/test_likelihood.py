"""Language-model scores: plain counts for the base, proper probabilities for the rest."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dimforge.llm.likelihood import (
    PRIOR, BitModel, Followers, _ask, _run_counts, _score, _sum_equal, byte_runs, document_scores, score_texts,
)


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", low), None]


def base(rows, training):
    seen = Counter(t for i, text in rows if i in training for t in tokens(text))
    n, v = sum(seen.values()), len(seen)
    return {i: (len(tokens(x)), sum(seen[t] > 0 for t in tokens(x)), n,
                sum(math.log10((seen[t] + 1) / (n + v + 1)) for t in tokens(x))) for i, x in rows}


def check(got, want):
    assert len(got) == len(want)
    for r in got:
        *counts, score = want[r["doc_id"]]
        assert [r["n_tokens"], r["n_known"], r["train_tokens"]] == counts
        assert r["base_score"] == pytest.approx(score, rel=1e-9)


def test_whole_table(spark, tables_root):
    path = f"{tables_root}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    got = document_scores(spark, path).collect()
    training = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 7 != 2}
    check(got, base(rows, training))
    assert all(r["held_out"] == (r["doc_id"] not in training) for r in got)
    held = [r for r in got if r["held_out"]]
    per_byte = -sum(r["score"] for r in held) * math.log2(10) / sum(r["n_bytes"] for r in held)
    letters = Counter(b for i, text in rows if i not in training for b in (text or "").encode())
    total = sum(letters.values())
    alone = -sum(n * math.log2(n / total) for n in letters.values()) / total
    assert per_byte < 0.6 * alone  # without context a byte costs its entropy, at best


def fit(texts, asked=()):
    """A model of ``texts`` that can also price the runs of other texts."""
    runs = np.concatenate([byte_runs(t)[0] for t in (texts, asked) if len(t)])
    times = np.append(np.ones(len(byte_runs(texts)[0]), int), np.zeros(len(runs) - len(byte_runs(texts)[0]), int))
    common = [Followers(*_sum_equal(runs & np.uint64((1 << 8 * (order + 1)) - 1), times)) for order in (1, 2)]
    return BitModel(runs, times, common)


def price(model, text):
    return model.prices()[np.searchsorted(model.runs, byte_runs([text])[0])].sum()


def test_probabilities_of_all_bytes_add_up():
    """After any text, over all bytes and the end."""
    contexts = ["abcabc", "zzzzzz", "ab abc", ""]
    after = {c: (byte_runs([c])[0][-1] & ~np.uint64(255)) | np.arange(256, dtype=np.uint64) for c in contexts}
    texts = ["abcab " * 40, "bcd"]
    runs = np.concatenate([byte_runs(texts)[0], *after.values()])
    times = np.append(np.ones(len(byte_runs(texts)[0]), int), np.zeros(256 * len(contexts), int))
    common = [Followers(*_sum_equal(runs & np.uint64((1 << 8 * (order + 1)) - 1), times)) for order in (1, 2)]
    model = BitModel(runs, times, common)
    prices = model.prices()
    for own in after.values():
        assert (10 ** prices[np.searchsorted(model.runs, own)]).sum() == pytest.approx(1, abs=1e-5)


def test_prices_equal_a_plain_bit_by_bit_model():
    """With the learned weights and corrections, but contexts counted in the texts."""
    texts, asked = ["the cat sat on the mat " * 5, "thé end"], "the hat"
    model = fit(texts, [asked])
    padded = [b"\0" * 6 + t.encode() + b"\xff" for t in texts]
    want = 0.0
    data = b"\0" * 6 + asked.encode() + b"\xff"
    for i in range(6, len(data)):
        for bit in range(8):
            odds, known = [], 0
            for order in range(1, 7):
                follow = [p[j] for p in padded for j in range(6, len(p)) if p[j - order:j] == data[i - order:i]]
                follow = [f for f in follow if f >> (8 - bit) == data[i] >> (8 - bit)]
                ones = sum(f >> (7 - bit) & 1 for f in follow)
                odds.append(math.log((ones + PRIOR) / (len(follow) - ones + PRIOR)))
                known += bool(follow)
            x = sum(w * o for w, o in zip(model.weights[bit * 7 + known], [*odds, 1.0]))
            step = min(max(2 * x + 16, 0), 31.999)
            low, share = int(step), step % 1
            fixed = model.fixes[0][bit] / model.fixes[1][bit]
            chance = (1 / (1 + math.exp(-x)) + fixed[low] * (1 - share) + fixed[low + 1] * share) / 2
            want += math.log10(chance if data[i] >> (7 - bit) & 1 else 1 - chance)
    assert price(model, asked) == pytest.approx(want, rel=1e-4)


def test_a_byte_that_only_earlier_ones_tell_is_foreseen():
    model = fit(["xabcd1 yabcd2 " * 200], ["xabcd1", "xabcd2"])
    assert price(model, "xabcd1") > price(model, "xabcd2") + 0.1


def test_odd_rows(spark):
    rows = [(1, "The the THE Éa"), (2, None), (3, ""), (4, " \n"), (5, "word " * 50_000), (6, "the éa Éa new"), (7, "zz")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("block", F.lit("x")).withColumn("word", F.lit(1))
    for training in ({1, 2, 5}, set()):
        found = []
        for block_chars in (16_000_000, 1000):
            got = score_texts(frame, F.col("doc_id").isin(*training) if training else F.lit(False), block_chars).collect()
            check(got, base(rows, training))
            found.append({r["doc_id"]: r["score"] for r in got})
            assert all(r["score"] < 0 for r in got)
            if not training:  # every bit is a toss, those of the end too
                assert all(r["score"] == pytest.approx(-8 * (r["n_bytes"] + 1) * math.log10(2)) for r in got)
    large = spark.createDataFrame([(2 ** 60 + 1, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted([r["doc_id"] for r in score_texts(large, F.lit(True)).collect()], key=str) == [2 ** 60 + 1, None, None]
    assert score_texts(frame.limit(0), F.lit(True)).count() == 0


def test_counting_a_block_holds_little_besides_its_runs():
    draw = random.Random(4)
    texts = ["".join(draw.choices("abcdefgh ", k=1_900_000)) for _ in range(5)]
    rows = pd.DataFrame({"text": texts, "training": [True, True, False, True, True]})
    tracemalloc.start()
    runs, times = _run_counts(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 350e6
    found = [np.unique(byte_runs([t])[0], return_counts=True) for t in texts]
    want = pd.concat([pd.Series(n * known, index=keys) for (keys, n), known in zip(found, rows["training"])])
    want = want.groupby(level=0).sum()
    assert (runs == want.index.to_numpy()).all() and (times == want.to_numpy()).all()


def test_scoring_a_block_holds_few_bytes_for_each_character():
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["tea", "milk", "bread", "salt"], k=40_000)) for _ in range(10)]
    rows = pd.DataFrame({"doc_id": [str(i) for i in range(10)], "text": texts, "training": True, "block": 0})
    asked = _ask(2)(rows)
    prices = [np.full(len(times) // 4, -1, np.float32).tobytes() for times in asked["times"]]
    known = pd.DataFrame({"bucket": asked["bucket"], "prices": prices, "key": 0, "n": 0})
    tracemalloc.start()
    got = _score(2, 1, 1, 1)(rows, known)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * sum(map(len, texts))
    assert got["score"].tolist() == [-len(t) - 1 for t in texts]  # a price for each byte and the end
