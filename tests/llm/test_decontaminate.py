"""Benchmark passages in documents, against plain edit distance."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimforge.llm.decontaminate import Passages, closest_end, drop_contaminated, find_leaks

ITEM = "Why does the tall ship turn its bow into the rising wind before dawn?"


def nearest(pattern, text, anchored=False):
    """(distance, first end) by the full table of edit distances."""
    row = list(range(len(pattern) + 1))
    best = (row[-1], 0)
    for end, c in enumerate(text, 1):
        new = [end if anchored else 0]
        for i, p in enumerate(pattern, 1):
            new.append(min(row[i - 1] + (p != c), row[i] + 1, new[-1] + 1))
        row = new
        best = min(best, (row[-1], end))
    return best


@settings(max_examples=300, deadline=None)
@given(st.text("ab ", min_size=1, max_size=90), st.text("ab ", max_size=60), st.booleans())
def test_bit_parallel_distance(pattern, text, anchored):
    assert closest_end(pattern, text, anchored) == nearest(pattern, text, anchored)


@settings(max_examples=100, deadline=None)
@given(st.text("abc ", min_size=10, max_size=30), st.text("abc ", max_size=120))
def test_no_occurrence_is_missed(item, text):
    """Every item within its budget is found, with its distance."""
    search = Passages([(1, item)], 0.2, 1)
    clean, item = " ".join(text.split()), " ".join(item.split())
    if item:
        distance = nearest(item, clean)[0]
        want = distance if distance <= int(0.2 * len(item)) else None
        got = search.find(text)
        assert [g[1] for g in got] == ([] if want is None or not clean else [want])


def test_edited_copies_and_odd_rows(spark):
    letters = random.Random(4)
    edited = list(ITEM)
    for place in letters.sample(range(len(ITEM)), 6):
        edited[place] = letters.choice("xyz")
    docs = [(1, "Intro. " + ITEM.upper().replace(" ", "\n\t") + " More."), (2, "So: " + "".join(edited)), (3, None),
            (4, ""), (5, "the tall ship turn into the wind"), (6, "word " * 50_000 + ITEM), (1, ITEM)]
    items = [(10, ITEM), (11, None), (12, ""), (13, "tall  Ship turn"), (14, "all ship"), (10, ITEM)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    tests = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    got = sorted(tuple(r)[:3] for r in find_leaks(frame, tests).collect())
    short = [row for row in got if row[1] != 10]
    assert [row for row in got if row[1] == 10] == sorted([(1, 10, 0)] * 4 + [(2, 10, 6)] * 2 + [(6, 10, 0)] * 2)
    assert (5, 13, 0) in short and {item for _, item, _ in short} == {13}  # "all ship" is no run of whole words
    span = find_leaks(frame, tests).where("doc_id = 6 and item_id = 10").first()
    assert (span["start"], span["end"]) == (250_000, 250_000 + len(ITEM))
    kept = drop_contaminated(frame, tests)
    assert kept.columns == frame.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5]
    assert find_leaks(frame.limit(0), tests).count() == 0 == find_leaks(frame, tests.limit(0)).count()
