"""Near copies against a comparison of all pairs."""

import random
import tracemalloc

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dimforge.llm.components import connected_components
from dimforge.llm.near_copies import _link, keep_first_copies, least_matches, near_copies


def shingle_set(text, n=5):
    words = (text or "").split()
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1 if words else 0))}


def brute(rows, threshold=0.8):
    sets = [(i, shingle_set(t)) for i, t in rows]
    links, label = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}
    for a, (i, x) in enumerate(sets):
        for j, y in sets[:a]:
            if x and y and len(x & y) >= threshold * len(x | y) - 1e-9:
                links[i] += 1
                links[j] += 1
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return {(i, label[i], links[i]) for i in links}


def made_up_rows():
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    rows = [(10_000 + i, " ".join(word() for _ in range(60))) for i in range(40)]
    base = [word() for _ in range(120)]
    for i in range(120):  # one large group whose members differ in a few words
        text = list(base)
        for _ in range(draw.randrange(5)):
            text[draw.randrange(120)] = word()
        rows.append((i, " ".join(text)))
    rows += [(500 + i, rows[3][1]) for i in range(5)]
    rows += [(600, None), (601, ""), (602, " \n"), (603, "one two"), (604, "one  two"), (605, "one"),
             (606, "long " * 30_000), (607, "long " * 20_000)]
    return rows


@pytest.mark.parametrize("cell_size", [1_000_000, 9_000])
def test_all_links_are_found(spark, cell_size):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("rep", F.lit(1)).withColumn("digest", F.lit(2))
    got = {tuple(r) for r in near_copies(frame, cell_size=cell_size).collect()}
    assert got == brute(rows)


def test_one_of_each_class_stays(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows + rows[:1], "doc_id long, text string").withColumn("n", F.lit(1))
    kept = keep_first_copies(frame)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {label for _, label, _ in brute(rows)}
    assert near_copies(frame.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    """A pair at 0.8 has about 0.8 n equal values, far above what is asked."""
    assert all(m < 0.8 * 32 * (i + 1) * 0.9 for i, m in enumerate(least_matches(0.8, 1e-6)))


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 29), (50, 50)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "node long, label long")).collect()}
    assert got == {(i, 100) for i in range(101, 141)} | {(i, 3) for i in range(7, 30)}


def test_a_cell_of_many_texts_is_split_into_words_part_by_part():
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghij", k=9)) for _ in range(500)]
    texts = [" ".join(draw.choices(words, k=2_000)) for _ in range(450)]
    texts[449] = texts[0] + " end"
    rows = pd.DataFrame({"candidates": [i % 149 for i in range(449)] + [0], "rep": range(450), "text": texts, "copies": 1, "block": 0})
    tracemalloc.start()
    got = _link(5, .8, 1e-6)(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(got.itertuples(index=False, name=None)) == [(0, 1, 0), (449, 1, 0)]
    assert peak < 200e6
