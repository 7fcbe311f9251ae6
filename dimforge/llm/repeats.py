"""Remove passages that an earlier document already has, by partitioned suffix trees.

Suffixes (taken by words) are only compared down to the length of a passage.  They are
split by prefix into groups that fit in memory:

1. Every window of ``window`` words is filed under its smallest ``prefix``-gram, which
   is the same wherever the window occurs.  Prefixes that one document alone has are
   dropped before any text moves.
2. Documents send the words around the other prefixes.  Each prefix is a subtree, built
   by sorting its suffixes; neighbours that agree over the whole window are below one
   deep internal node, which is a repeat.
3. A prefix with very many windows is extended to the full window.  Its suffixes
   then lie below a single node, of which only the smallest document matters.  Such
   nodes travel in chunks cut by their content, so that copies send equal chunks, and
   each distinct chunk is looked up once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.words import Words, mix, slices, split_words

NO_ID = -(1 << 63)


def _filed(words: Words, window: int, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window: its first word, the place of its prefix, and its prefix."""
    grams, at = words.grams(prefix)
    counts = np.maximum(np.diff(words.first) - window + 1, 0)
    ends = np.cumsum(counts)
    inside = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
    begin = inside + np.repeat(at[:-1], counts)
    if not len(begin):
        return begin, begin, grams[:0].view(np.int64)
    place = begin + np.lib.stride_tricks.sliding_window_view(grams, window - prefix + 1).argmin(axis=1)[begin]
    return inside + np.repeat(words.first[:-1], counts), place, grams[place].view(np.int64)


def _prefixes(window: int, prefix: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The distinct prefixes of each document, with the number of windows filed there."""
        for part in slices(batches):
            words = split_words(part["text"])
            start, place, gram = _filed(words, window, prefix)
            new = np.flatnonzero(np.diff(place, prepend=-1))
            owner = part["doc_id"].to_numpy()[words.text_of[start[new]]] if len(new) else start
            found = pd.DataFrame({"doc_id": owner, "gram": gram[new], "windows": np.diff(new, append=len(place))})
            yield found.groupby(["doc_id", "gram"], sort=False, as_index=False)["windows"].sum()
    return run


def _runs(start: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-last index of each run of consecutive starts in one group."""
    cut = np.flatnonzero((np.diff(start) != 1) | (np.diff(group) != 0)) + 1
    return np.append(0, cut)[:len(start)], np.append(cut, len(start))[:len(cut) + (len(start) > 0)]


def _chunks(start: np.ndarray, node: np.ndarray, most: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Runs of consecutive starts, cut before one node in 16 (told by its hash) and
    after ``most`` nodes."""
    low, high = _runs(start, np.cumsum(node % np.uint64(16) == 0))
    inside = np.arange(len(start)) - np.repeat(low, high - low)
    return _runs(start, np.cumsum(inside % most == 0))


def _suffixes(window: int, prefix: int, whole: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The windows filed under each document's marked prefixes: as runs of word
        codes, or with ``whole`` as chunks of hashes of all their words."""
        for part in slices(batches):
            words = split_words(part["text"])
            start, place, gram = _filed(words, window, prefix)
            owner = words.text_of[start] if len(start) else start
            salt = lambda grams, text: mix(grams.view(np.uint64) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            marks = np.concatenate([np.asarray(g, dtype=np.int64) for g in part["grams"]])
            marked = salt(marks, np.repeat(np.arange(len(part)), part["grams"].map(len)))
            keep = np.isin(salt(gram, owner), marked)
            start, place, gram, owner = start[keep], place[keep], gram[keep], owner[keep]
            doc_id, first = part["doc_id"].to_numpy()[owner], start - words.first[owner]
            if whole:
                grams, at = words.grams(window)
                node = grams[first + at[owner]]
                low, high = _chunks(start, node)
                nodes = [node[a:b].view(np.int64) for a, b in zip(low, high)]
                yield pd.DataFrame({"doc_id": doc_id[low], "start": first[low], "nodes": nodes})
            else:
                low, high = _runs(start, place)
                codes = words.hashes.astype(np.uint32)
                text = [codes[a:b].tobytes() for a, b in zip(start[low], start[high - 1] + window)]
                yield pd.DataFrame({"gram": gram[low], "doc_id": doc_id[low], "start": first[low], "words": text})
    return run


def _repeats(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Runs of windows that a smaller document has too, from whole subtrees."""
    size = rows["words"].map(len).to_numpy() // 4 - window + 1
    codes = np.frombuffer(b"".join(rows["words"]), dtype=np.uint32)
    ends = np.cumsum(size)
    inside = np.arange(ends[-1]) - np.repeat(ends - size, size)
    owner = np.repeat(np.arange(len(rows)), size)
    suffix = np.lib.stride_tricks.sliding_window_view(codes, window)[np.arange(ends[-1]) + owner * (window - 1)]
    order = np.argsort(np.ascontiguousarray(suffix).view(f"V{4 * window}").ravel(), kind="stable")
    common = (suffix[order[1:]] == suffix[order[:-1]]).cumprod(axis=1).sum(axis=1)  # with the suffix before
    node = np.flatnonzero(np.append(0, common) < window)
    doc_id = rows["doc_id"].to_numpy()[owner]
    least = np.repeat(np.minimum.reduceat(doc_id[order], node), np.diff(np.append(node, len(order))))
    again = np.sort(order[doc_id[order] > least])
    start = rows["start"].to_numpy()[owner[again]] + inside[again]
    low, high = _runs(start, owner[again])
    return pd.DataFrame({"doc_id": doc_id[again][low], "start": start[low], "stop": start[high - 1] + window})


def _subtrees(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Build subtrees from rows in order of their prefix."""
        held = []
        for rows in batches:
            if len(rows):
                last = rows["gram"].iloc[-1]
                done = int(np.searchsorted(rows["gram"].to_numpy(), last))
                if done:  # the last prefix may go on in the next batch
                    yield _repeats(pd.concat([*held, rows.iloc[:done]], ignore_index=True), window)
                    held = []
                elif held and held[-1]["gram"].iloc[-1] != last:
                    yield _repeats(pd.concat(held, ignore_index=True), window)
                    held = []
                held.append(rows.iloc[done:])
        if held:
            yield _repeats(pd.concat(held, ignore_index=True), window)
    return run


def _repeated_chunks(chunks: DataFrame, window: int) -> DataFrame:
    """Spans of the nodes in ``chunks`` (doc_id, start, nodes) that a smaller document
    has too."""
    chunks = chunks.withColumn("chunk", F.xxhash64("nodes"))
    distinct = (chunks.groupBy("chunk", "nodes").agg(F.min("doc_id").alias("doc_id"))
                .select("chunk", "doc_id", F.posexplode("nodes").alias("at", "node")))
    least = distinct.groupBy("node").agg(F.min("doc_id").alias("least"))
    known = (distinct.select("chunk", "at", "node").join(least, "node").groupBy("chunk")
             .agg(F.sort_array(F.collect_list(F.struct("at", "least")))["least"].alias("least")))
    again = chunks.select("chunk", "doc_id", "start").join(known, "chunk").where(F.array_min("least") < F.col("doc_id"))
    # Nodes side by side make one span, from the first of them to the last.
    earlier = lambda at: F.coalesce(F.get("least", at) < F.col("doc_id"), F.lit(False))
    edges = lambda step: F.filter(F.sequence(F.lit(0), F.size("least") - 1), lambda at: earlier(at) & ~earlier(at + step))
    spans = F.arrays_zip(edges(-1).alias("low"), edges(1).alias("high"))
    return (again.select("doc_id", "start", F.explode(spans).alias("span"))
            .select("doc_id", (F.col("start") + F.col("span.low")).alias("start"),
                    (F.col("start") + F.col("span.high") + window).alias("stop")))


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id and text, with a number for a null doc_id: joins on it then need no
    filter, and Spark moves the texts once for all of them."""
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")


def repeated_passages(docs: DataFrame, window: int = 13, prefix: int = 6, subtree_windows: int = 10_000) -> DataFrame:
    """Spans of words (doc_id, start, stop) covered by windows of ``window`` words that
    also occur in a document with a smaller doc_id.  Spans of a document may overlap.
    A prefix of more than ``subtree_windows`` windows is extended."""
    texts = _keyed(docs)
    # Sizes and marks both come from this one shuffle.  For that they must use all of its
    # columns, and these must not be nullable, or joins would filter one of the two.
    filed = (texts.mapInPandas(_prefixes(window, prefix), "doc_id long, gram long, windows long")
             .select(*[F.coalesce(c, F.lit(0)).alias(c) for c in ("doc_id", "gram", "windows")]).repartition("gram"))
    shared = (filed.groupBy("gram").agg(F.sum("windows").alias("size"), F.min("doc_id").alias("low"),
                                        F.max("doc_id").alias("high")).where("low < high").select("gram", "size"))
    marks = filed.join(shared, "gram").select(
        "doc_id", "gram", (F.greatest("size", "windows") > subtree_windows).alias("many"))

    def suffixes(many: bool, schema: str) -> DataFrame:
        own = marks.where(F.col("many") == many).groupBy("doc_id").agg(F.collect_list("gram").alias("grams"))
        return texts.join(own, "doc_id").mapInPandas(_suffixes(window, prefix, many), schema)

    trees = (suffixes(False, "gram long, doc_id long, start long, words binary")
             .repartition("gram").sortWithinPartitions("gram")
             .mapInPandas(_subtrees(window), "doc_id long, start long, stop long"))
    chunks = suffixes(True, "doc_id long, start long, nodes array<long>")
    return trees.union(_repeated_chunks(chunks, window))


def _strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the spans out of each text."""
    for part in slices(batches):
        out = []
        for doc_id, text, spans in part[["doc_id", "text", "spans"]].itertuples(index=False):
            words = text.encode().split() if text else []
            total = len(words)
            if spans is not None and len(spans):
                change = np.zeros(total + 1, dtype=np.int64)
                np.add.at(change, spans[::2], 1)
                np.add.at(change, spans[1::2], -1)
                words = list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))
            out.append((doc_id, b" ".join(words).decode(), total, total - len(words)))
        yield pd.DataFrame(out, columns=["doc_id", "kept", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, window: int = 13, subtree_windows: int = 10_000) -> DataFrame:
    """Each document without the words that :func:`repeated_passages` covers.

    Returns doc_id, kept (the words left, joined by one space), n_words and n_removed.
    Words are runs of characters other than ASCII white space, compared unchanged.  A
    null text has no words; texts shorter than a window stay whole.  What repeats only
    within one document stays.  Rows that repeat a doc_id are treated as one document, and so are
    those without one, which come before all others.
    No rows give no rows; other columns are ignored.
    """
    spans = (repeated_passages(docs, window, subtree_windows=subtree_windows).groupBy("doc_id")
             .agg(F.flatten(F.collect_list(F.array("start", "stop"))).alias("spans")))
    return (_keyed(docs).join(spans, "doc_id", "left")
            .mapInPandas(_strip, "doc_id long, kept string, n_words long, n_removed long")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table without repeated passages, the texts as digests."""
    return (remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))
