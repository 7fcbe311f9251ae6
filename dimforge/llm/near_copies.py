"""Join documents that share most of their word 5-grams.

Texts with equal shingle sets form one class.  Classes that agree in a band of MinHash
values are candidates, and each group of connected candidates is compared where it
lies: MinHash values are looked at a few at a time, and a pair is dropped once the
posterior probability that its similarity reaches the threshold is below a tolerance.
The rest are verified on their whole shingle sets.  Only sums per class leave a group,
never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.components import connected_components
from dimforge.llm.words import mix, slices, split_words
from dimforge.session import materialize

BANDS, ROWS = 32, 5
#: A pair at the threshold of 0.8 shares no band with a probability of 3 in a million.
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
#: MinHash values looked at before each decision.
STEP = 32


def shingles(texts: pd.Series, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word ``n``-grams (a shorter text is one
    shingle), and where those of each text begin."""
    grams, at = split_words(texts).grams(n, short=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """MinHash values as rows; every text must have a shingle."""
    return np.stack([np.minimum.reduceat(grams * seed, at[:-1]) for seed in _SEEDS], axis=1)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """Equal MinHash values needed after each step to stay a candidate.

    With all similarities equally likely beforehand, m of n equal values leave a
    probability of sum(C(n+1, i) t^i (1-t)^(n+1-i), i <= m) that the similarity is t
    or more.
    """
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _sketch(n: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches):
            grams, at = shingles(part["text"], n)
            some = np.flatnonzero(np.diff(at))
            out = part[["doc_id"]].assign(digest=None, size=np.diff(at), bands=None)
            if len(some):
                bands = mix(signatures(grams, np.append(at[some], at[-1])).reshape(-1, BANDS, ROWS)
                            * _SEEDS[:ROWS]).sum(axis=2, dtype=np.uint64).view(np.int64)
                out.loc[some, "digest"] = pd.Series(
                    [hashlib.sha256(grams[at[i]:at[i + 1]].tobytes()).digest()[:16] for i in some], index=some)
                out.loc[some, "bands"] = pd.Series(list(bands), index=some)
            yield out
    return sketch


class _Group:
    """Classes compared with each other: shingles as small numbers, MinHash values."""

    def __init__(self, grams: np.ndarray, at: np.ndarray):
        self.size, self.at = np.diff(at), at
        self.distinct, self.number = np.unique(grams, return_inverse=True)
        self.signature = signatures(grams, at)

    def similar(self, i: int, others: np.ndarray, threshold: float, needed: list[int]) -> np.ndarray:
        """Which of ``others`` have a similarity of at least ``threshold`` to ``i``."""
        small, large = np.minimum(self.size[others], self.size[i]), np.maximum(self.size[others], self.size[i])
        others = others[small >= threshold * large - 1e-9]
        equal = np.zeros(len(others), dtype=np.int64)
        for step, least in enumerate(needed):
            part = slice(step * STEP, step * STEP + STEP)
            equal += (self.signature[others, part] == self.signature[i, part]).sum(axis=1)
            others, equal = others[equal >= least], equal[equal >= least]
        if not len(others):
            return others
        own = np.zeros(len(self.distinct), dtype=np.int64)
        own[self.number[self.at[i]:self.at[i + 1]]] = 1
        size = self.size[others]
        begin = np.cumsum(size) - size
        places = np.arange(size.sum()) + np.repeat(self.at[others] - begin, size)
        both = np.add.reduceat(own[self.number[places]], begin)
        return others[both >= threshold * (size + self.size[i] - both) - 1e-9]


def _link(n: int, threshold: float, tolerance: float):
    needed = least_matches(threshold, tolerance)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """Links and the smallest connected class of each class in one cell."""
        rows = rows.drop_duplicates(["candidates", "rep"]).sort_values(["candidates", "rep"], ignore_index=True)
        parts = [shingles(part["text"], n) for part in slices([rows])]
        grams = np.concatenate([own for own, _ in parts])
        at = np.cumsum([0, *np.concatenate([np.diff(begin) for _, begin in parts])])
        rep, copies, block = (rows[c].to_numpy() for c in ("rep", "copies", "block"))
        links, root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        edges = np.flatnonzero(np.diff(rows["candidates"].to_numpy(), prepend=-1, append=-1))
        for low, high in zip(edges, edges[1:]):
            group = _Group(grams[at[low]:at[high]], at[low:high + 1] - at[low])
            across = block[low:high].min() != block[low:high].max()
            for i in range(high - low - 1):
                others = np.arange(i + 1, high - low)
                if across:  # pairs within a block are compared in the block's own cell
                    others = others[block[low + others] != block[low + i]]
                found = low + group.similar(i, others, threshold, needed)
                if len(found):
                    links[low + i] += copies[found].sum()
                    links[found] += copies[low + i]
                    joined = np.unique(root[np.append(found, low + i)])
                    if len(joined) > 1:
                        own = root[low:high]
                        own[np.isin(own, joined)] = joined[0]
        some = links > 0
        return pd.DataFrame({"rep": rep[some], "links": links[some], "root": rep[root[some]]})
    return link


def near_copies(docs: DataFrame, n: int = 5, threshold: float = 0.8, tolerance: float = 1e-6,
                cell_size: int = 1_000_000) -> DataFrame:
    """A row (doc_id, class_id, links) for each document.

    ``links`` counts the other documents whose sets of word ``n``-grams have a Jaccard
    similarity of ``threshold`` or more with the document's, equal texts included.
    ``class_id`` is the smallest doc_id that links lead to, over any number of steps.

    A text of fewer than ``n`` words is one shingle.  Null texts and those without a
    word have no links.  A doc_id stands for one text; repeated rows count as copies.
    No rows give no rows, and other columns are ignored.

    ``cell_size`` (shingles) bounds what a task holds: a larger group of candidates is
    dealt into blocks, and every pair of blocks is a cell.
    """
    spark = docs.sparkSession
    sketches = materialize(docs.select("doc_id", "text").mapInPandas(
        _sketch(n), "doc_id long, digest binary, size long, bands array<bigint>"))
    classes = materialize(sketches.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("bands").alias("bands")))
    banded = classes.select("rep", F.posexplode("bands").alias("band", "value"))
    shared = (banded.groupBy("band", "value").agg(F.min("rep").alias("label"), F.max("rep").alias("last"))
              .where("label < last").drop("last"))
    candidates = connected_components(banded.join(shared, ["band", "value"]).select(F.col("rep").alias("node"), "label"))
    member = candidates.union(candidates.select("label", "label").distinct()).toDF("rep", "candidates")
    member = member.join(classes.select("rep", "copies", (F.col("size") + 250).alias("size")), "rep")
    total = member.groupBy("candidates").agg(F.ceil(F.sum("size") / cell_size).cast("int").alias("blocks"))
    cells = int((member.agg(F.sum("size")).first()[0] or 0) // cell_size + 1)
    deal = lambda c, many: F.pmod(F.xxhash64(c), many).cast("int")
    dealt = (member.join(total, "candidates").withColumn("block", deal("rep", F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("rep", "candidates", "copies", "block",
                     F.when(F.col("blocks") == 1, deal("candidates", F.lit(cells))).otherwise(F.col("candidates")).alias("home"),
                     F.when(F.col("blocks") > 1, F.least("block", "other")).otherwise(-1).alias("low"),
                     F.greatest("block", "other").alias("high")))
    found = materialize(dealt.join(docs.select(F.col("doc_id").alias("rep"), "text"), "rep")
                        .groupBy("home", "low", "high")
                        .applyInPandas(_link(n, threshold, tolerance), "rep long, links long, root long"))
    roots = connected_components(found.select(F.col("rep").alias("node"), F.col("root").alias("label")))
    per_class = (classes.select("digest", "rep", "copies")
                 .join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
                 .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
                 .select("digest", F.coalesce("label", "rep").alias("class_id"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (sketches.select("doc_id", "digest").join(per_class, "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each class of near copies."""
    kept = near_copies(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies in the ``documents`` table."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
