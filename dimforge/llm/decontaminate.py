"""Find benchmark passages in documents, allowing for a few edits.

An item that occurs with at most k edits keeps at least one of k + 1 pieces
unchanged (pigeonhole principle).  One automaton finds the exact hits of all pieces
in a pass over the text.  Around a hit, ever longer runs of pieces are compared by
bit-parallel edit distance (Myers): the same principle, halving the item again and
again, says that around one intact piece each run of n pieces has under n edits.  So
chance hits end at once and every occurrence within the budget is found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from math import ceil

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FOUND = "array<struct<item_id: bigint, distance: int, start: int, end: int>>"


def normalise(text: str) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join(text.lower().split())


@lru_cache(maxsize=1 << 16)
def _masks(pattern: str) -> dict[str, int]:
    """For each character, the places where ``pattern`` has it, as bits."""
    at: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        at[c] |= 1 << i
    return dict(at)


def closest_end(pattern: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """(distance, end) of the substring of ``text`` nearest to ``pattern``, the
    first of equals; with ``anchored`` the substring begins where the text does."""
    m = len(pattern)
    at = _masks(pattern)
    full, last = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = full, 0, m
    best = (m, 0)
    for end, c in enumerate(text, 1):
        same = at.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        gain, loss = down | (full & ~(across | up)), up & across
        distance += bool(gain & last) - bool(loss & last)
        gain = ((gain << 1) | anchored) & full
        loss = (loss << 1) & full
        vertical = same | down
        up = loss | (full & ~(vertical | gain))
        down = gain & vertical
        if distance < best[0]:
            best = (distance, end)
    return best


def _near(text: str, place: int, run: str, edits: int) -> bool:
    """Whether ``run`` occurs within so many edits at about ``place``."""
    return closest_end(run, text[max(0, place - edits):max(0, place + len(run) + edits)])[0] <= edits


class Passages:
    """Search for (item_id, text) items with up to ``error_rate`` edits a
    character.  Items under ``least_chars`` must occur unchanged, as whole words.  Null
    and empty ones are not searched for."""

    def __init__(self, items: Iterable[tuple[int, str | None]], error_rate: float, least_chars: int):
        self.items = []
        pieces = defaultdict(list)
        for item_id, raw in items:
            text = normalise(raw or "")
            if not text:
                continue
            short = len(text) < least_chars
            budget = 0 if short else int(error_rate * len(text))
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for i, (begin, end) in enumerate(zip(cuts, cuts[1:])):
                runs, n = [], 2
                while n <= budget:  # the run of n pieces, counted from the start, that holds this one
                    first, past = i // n * n, min(i // n * n + n, budget + 1)
                    runs.append((text[cuts[first]:cuts[past]], begin - cuts[first], past - first - 1))
                    n *= 2
                pieces[text[begin:end]].append((len(self.items), begin, runs))
            self.items.append((item_id, text, budget, short))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        if pieces:
            self.pieces.make_automaton()

    def find(self, raw: str | None) -> list[tuple[int, int, int, int]]:
        """The closest occurrence of each item found: (item_id, distance, start,
        end), the places being those in the normalised text."""
        if not raw or not self.items:
            return []
        text = normalise(raw)
        starts = defaultdict(set)
        for last, (size, places) in self.pieces.iter(text):
            here = last + 1 - size
            for item, begin, runs in places:
                if self.items[item][3] and (text[here - 1:here].isalnum() or text[last + 1:last + 2].isalnum()):
                    continue
                if here - begin not in starts[item] and all(_near(text, here - before, run, edits)
                                                            for run, before, edits in runs):
                    starts[item].add(here - begin)
        found = []
        for item, places in starts.items():
            item_id, pattern, budget, _ = self.items[item]
            spans: list[list[int]] = []
            for place in sorted(places):  # the item may start up to ``budget`` off
                low, high = max(0, place - budget), place + len(pattern) + budget
                if spans and low <= spans[-1][2] + budget:
                    spans[-1][1:] = [high, place]
                else:
                    spans.append([low, high, place])
            best = (budget + 1, 0)
            for low, high, _ in spans:
                distance, end = closest_end(pattern, text[low:high])
                best = min(best, (distance, low + end))
            if best[0] <= budget:
                distance, end = best
                back = text[max(0, end - len(pattern) - budget):end][::-1]
                found.append((item_id, distance, end - closest_end(pattern[::-1], back, anchored=True)[1], end))
        return sorted(found)


def benchmark_passages(text: Column, items: list[tuple[int, str | None]], error_rate: float = 0.1,
                       least_chars: int = 20) -> Column:
    """An array of (item_id, distance, start, end) for each whole text."""
    searchers: list[Passages] = []

    @F.pandas_udf(_FOUND)
    def find(texts: pd.Series) -> pd.Series:
        if not searchers:  # built once per Python worker
            searchers.append(Passages(items, error_rate, least_chars))
        return texts.map(searchers[0].find, na_action=None)

    return find(text)


def read_items(benchmark: DataFrame, most_chars: int = 2_500_000) -> list[tuple[int, str | None]]:
    """The items on the driver, from where they go to every task.  Test sets are
    small; one of more than ``most_chars`` characters, which take about 200 bytes each in
    every Python worker, is refused, and its parts can be searched for one by one."""
    rows = benchmark.select("item_id", "text")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > most_chars:
        raise ValueError(f"the benchmark has {size} characters; search for it in {ceil(size / most_chars)} parts")
    return [tuple(r) for r in rows.collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1) -> DataFrame:
    """A row (doc_id, item_id, distance, start, end) for each benchmark item that a
    document contains, at its closest occurrence.

    Case and white space don't count.  Items under 20 characters are found where they
    occur unchanged as whole words.  Null and empty texts hold nothing.  Repeated
    documents and items are each reported; other columns are ignored.
    """
    found = benchmark_passages(F.col("text"), read_items(benchmark), error_rate)
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1) -> DataFrame:
    """The documents that hold no benchmark item.

    Items under 20 characters don't count here, as clean text holds them by chance.  Rows
    without a text, repeated ones and other columns are kept as they are."""
    items = [(item_id, text) for item_id, text in read_items(benchmark) if len(normalise(text or "")) >= 20]
    return docs.where(F.size(benchmark_passages(F.col("text"), items, error_rate)) == 0)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in the ``documents`` table."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
