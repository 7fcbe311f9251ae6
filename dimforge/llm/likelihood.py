"""Score texts by a bitwise language model with logistic context mixing.

Each bit of a byte is predicted from the one to six bytes before it.  For each of these
contexts, how often every byte followed it in the training texts tells how often the next
bit was 0 or 1.  The predictions are combined in the logistic domain by weights that a gate
selects (the bit's place, and how many contexts are known), which are learned online, each
step correcting them by the error of the prediction.  A last table, learned the same way,
corrects predictions that turn out too sure or not sure enough.

What a byte costs depends only on itself and the six bytes before it.  So texts are dealt
into blocks, a block sends each distinct run of seven bytes once, with its count in
training, and gets its price back.  Runs with the same three bytes before the last meet in
one task, which thus knows all of what followed their contexts.  A byte that no text has
ends each text, so that the probabilities of all texts add up to one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.language import held_out
from dimforge.llm.words import mix, slices, split_words
from dimforge.session import materialize

LONGEST = 6
#: The contexts of up to this many bytes are counted over all texts beforehand.
COMMON = 2
INPUTS = LONGEST
GATES = 8 * (INPUTS + 1)
#: Added to both counts of a context.
PRIOR = 0.4
#: Steps of the correcting table, in units of half a natural logarithm of the odds.
LEVELS = 33
END = b"\xff"
#: Characters that a task splits at a time.  Its arrays take some 50 bytes for each.
PART_CHARS = 500_000


def byte_runs(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of each text, and its end, the run of seven bytes that ends there
    (the last one lowest), and the number of runs of each text."""
    parts = [(t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"") + END for t in texts]
    size = np.array([len(p) for p in parts], dtype=np.int64)
    data = np.frombuffer(b"".join(bytes(LONGEST) + p for p in parts), dtype=np.uint8)
    run = data.astype(np.uint64)
    for back in range(1, LONGEST + 1):
        run[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    keep = np.ones(len(data), dtype=bool)
    begins = np.cumsum(size + LONGEST) - size - LONGEST
    for i in range(LONGEST):
        keep[begins + i] = False
    return run[keep], size


def _sum_equal(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys with the sums of their ``n``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


def _places(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``np.searchsorted`` for very many values.  They are looked up in order, which finds
    neighbours in the processor's cache and is several times faster."""
    order = np.argsort(values)
    found = np.empty(len(values), dtype=np.int64)
    found[order] = np.searchsorted(keys, values[order])
    return found


def _merge(parts: list[tuple[np.ndarray, np.ndarray]], most: int = 1_000_000) -> tuple[np.ndarray, np.ndarray]:
    """The same over several lists of sorted distinct keys with their ``n``.  Keys are taken
    range by range, about ``most`` at a time, so that only the lists and the result are
    held whole."""
    longest = max((keys for keys, _ in parts), key=len)
    ranges = sum(len(keys) for keys, _ in parts) // most + 1
    edges = longest[len(longest) * np.arange(1, ranges) // ranges]
    cuts = [[0, *np.searchsorted(keys, edges), len(keys)] for keys, _ in parts]
    found = [_sum_equal(*(np.concatenate([part[side][cut[i]:cut[i + 1]] for part, cut in zip(parts, cuts, strict=True)])
                          for side in (0, 1))) for i in range(ranges)]
    return np.concatenate([keys for keys, _ in found]), np.concatenate([n for _, n in found])


def _context(runs: np.ndarray, order: int) -> np.ndarray:
    """The last byte of each run with the ``order`` bytes before it."""
    return runs & np.uint64((1 << 8 * (order + 1)) - 1)


class Followers:
    """How often each byte followed each context of one length."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        """``keys`` are sorted and distinct contexts with their byte."""
        self.keys = keys
        sums = np.append(0, np.cumsum(n))
        #: For each key how often its context came with the first 0, 1, ... 8 bits of its byte.
        self.times = np.zeros((len(keys), 9), dtype=np.float32)
        for bits in range(9 if len(keys) else 0):
            prefix = keys >> np.uint64(8 - bits)
            new = np.append(True, prefix[1:] != prefix[:-1])
            edges = np.append(np.flatnonzero(new), len(new))
            self.times[:, bits] = np.diff(sums[edges])[np.cumsum(new) - 1]


class BitModel:
    """The model of some runs, which must be all that share the three bytes before the last
    with any of them.  ``times`` counts each run in training (0 if it is only to be priced);
    ``common`` are the followers of shorter contexts, over all texts."""

    def __init__(self, runs: np.ndarray, times: np.ndarray, common: list[Followers], passes: int = 1):
        self.runs, self.times = _sum_equal(runs, times)
        self.tables, self.places = [], []
        for order in range(1, LONGEST + 1):
            own = _context(self.runs, order)
            if order <= COMMON:
                table = common[order - 1]
                place = np.searchsorted(table.keys, own)
            elif order == LONGEST:
                table, place = Followers(self.runs, self.times), np.arange(len(self.runs))
            else:
                keys, n = _sum_equal(own, self.times)
                table, place = Followers(keys, n), np.searchsorted(keys, own)
            self.tables.append(table)
            self.places.append(place.astype(np.int32))
        self.weights = np.tile(np.append(np.full(INPUTS, 0.3), 0.0), (GATES, 1))
        #: Of each gate and step of the odds: how often the bit was 1, and how often it came.
        level = (np.arange(LEVELS) - LEVELS // 2) / 2
        self.fixes = np.stack([20 / (1 + np.exp(-level)), np.full(LEVELS, 20.0)])[:, None].repeat(8, axis=1)
        self._learn(passes)

    def _bits(self, rows: np.ndarray, without: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each bit of the last byte, from the highest: whether it is 1, how strongly each
        context (and a constant) speaks for 1, and the gate."""
        seen = np.stack([np.take(table.times, place[rows], axis=0) for table, place in zip(self.tables, self.places, strict=True)])
        seen = np.maximum(np.ascontiguousarray(seen.transpose(2, 0, 1)) - without, 0)
        last = self.runs[rows].astype(np.uint8)
        for n in range(8):
            one = (last >> (7 - n)) & 1 == 1
            inputs = np.ones((INPUTS + 1, len(rows)))
            inputs[:INPUTS] = np.log((seen[n + 1] + np.float32(PRIOR)) / (seen[n] - seen[n + 1] + np.float32(PRIOR)))
            inputs[:INPUTS] *= np.where(one, 1.0, -1.0)
            known = (seen[n] > 0).view(np.uint8).sum(axis=0, dtype=np.uint8)
            yield one, inputs, known.astype(np.int64) + n * (INPUTS + 1)

    def _learn(self, passes: int, rate: float = 0.1, batch: int = 4096) -> None:
        """Go over the training runs, each time without the occurrence that is predicted."""
        known = np.flatnonzero(self.times)
        known = known[np.argsort(mix(self.runs[known]), kind="stable")]
        for turn in range(passes):
            for at in range(0, len(known), batch):
                rows = known[at:at + batch]
                times = self.times[rows]
                for one, inputs, gate in self._bits(rows, 1):
                    odds = (np.take(self.weights.T, gate, axis=1) * inputs).sum(axis=0)
                    error = times * (one - 1 / (1 + np.exp(-odds)))
                    mass = np.bincount(gate, times, GATES) + 1
                    for i, own in enumerate(inputs):
                        self.weights[:, i] += rate * np.bincount(gate, error * own, GATES) / mass
                    if turn == passes - 1:
                        level, share = self._level(odds)
                        for step, part in ((level, 1 - share), (level + 1, share)):
                            cell = gate // (INPUTS + 1) * LEVELS + step
                            for side, weight in enumerate((times * part * one, times * part)):
                                self.fixes[side] += np.bincount(cell, weight, 8 * LEVELS).reshape(8, LEVELS)

    @staticmethod
    def _level(odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The step of the correcting table below some odds, and how far they are past it."""
        place = np.clip(odds * 2 + LEVELS // 2, 0, LEVELS - 1.001)
        level = place.astype(np.int64)
        return level, place - level

    def prices(self, most: int = 16_384) -> np.ndarray:
        """The log10 probability of the last byte of each of ``self.runs`` after the others."""
        cost = np.zeros(len(self.runs))
        fixed = self.fixes[0] / self.fixes[1]
        for at in range(0, len(self.runs), most):
            rows = np.arange(at, min(at + most, len(self.runs)))
            for n, (one, inputs, gate) in enumerate(self._bits(rows)):
                odds = (np.take(self.weights.T, gate, axis=1) * inputs).sum(axis=0)
                level, share = self._level(odds)
                chance = (1 / (1 + np.exp(-odds)) + fixed[n, level] * (1 - share) + fixed[n, level + 1] * share) / 2
                cost[rows] += np.log10(np.where(one, chance, 1 - chance))
        return cost


# Word hashes have this bit set; keys below it are contexts of two bytes with their byte.
_WORD_BIT = np.uint64(1 << 24)


def _words(texts: Iterable[str | None]) -> np.ndarray:
    return split_words(texts, lower=True).hashes | _WORD_BIT


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and how often each occurs; sorting is several times
    faster than hashing."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def _run_counts(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of texts, and how often each occurs in those for training."""
    found = []
    for part in slices([rows]):
        for training, texts in part.groupby("training")["text"]:
            runs, n = _distinct(byte_runs(texts)[0])
            found.append((runs, n * int(training)))
    return _merge(found)


def _count(batches: Iterator[pd.DataFrame], most: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """How often words and contexts of two bytes occur in training texts; contexts of other
    texts count 0.  About ``most`` keys are held at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    frame = lambda keys, n: pd.DataFrame({"key": keys.view(np.int64), "n": n})
    for part in slices(batches, max_chars=PART_CHARS):
        runs, n = _run_counts(part)
        held += [_sum_equal(_context(runs, COMMON), n), _distinct(_words(part["text"][part["training"]]))]
        if sum(len(keys) for keys, _ in held) > most:
            held = [_sum_equal(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]))]
            if len(held[0][0]) > most // 2:
                yield frame(*held.pop())
    if held:
        yield frame(*_sum_equal(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])))


def _planes(values: np.ndarray) -> bytes:
    """Integers as bytes, all first ones, then all second ones and so on: the many zeros
    then lie together, which Spark's compression makes small."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _by_bucket(runs: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of sorted runs by bucket, and where each bucket ends.  Runs with the same
    three bytes before the last share a bucket."""
    bucket = mix((runs >> np.uint64(8)) & np.uint64((1 << 24) - 1)) % np.uint64(buckets)
    bucket = bucket.astype(np.min_scalar_type(buckets))
    return np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=buckets))


def _ask(buckets: int):
    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        """The distinct runs of one block of texts, by bucket."""
        runs, times = _run_counts(rows)
        order, ends = _by_bucket(runs, buckets)
        own = [(int(rows["block"].iloc[0]), bucket, _planes(np.diff(runs[at], prepend=np.uint64(0))),
                _planes(times[at].astype(np.uint32)))
               for bucket, at in enumerate(np.split(order, ends[:-1])) if len(at)]
        return pd.DataFrame(own, columns=["block", "bucket", "runs", "times"])
    return ask


def _price(common: list[Followers]):
    def price(rows: pd.DataFrame) -> pd.DataFrame:
        """The prices of one bucket's runs, for each block in its own order."""
        asked = [np.cumsum(_from_planes(data, np.uint64), dtype=np.uint64) for data in rows["runs"]]
        times = [_from_planes(data, np.uint32).astype(np.int64) for data in rows["times"]]
        model = BitModel(np.concatenate(asked), np.concatenate(times), common)
        prices = model.prices().astype(np.float32)
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"],
                             "prices": [prices[np.searchsorted(model.runs, own)].tobytes() for own in asked]})
    return price


def _words_of_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct words of each block."""
    held: dict[int, np.ndarray] = {}
    for part in slices(batches, max_chars=PART_CHARS):
        for block, rows in part.groupby("block"):
            own = _words(rows["text"])
            held[block] = _distinct(np.append(held[block], own) if block in held else own)[0]
    for block, keys in held.items():
        yield pd.DataFrame({"key": keys.view(np.int64), "block": block})


def _score(buckets: int, tokens: int, distinct: int, ends: int):
    below = tokens + distinct + 1

    def score(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        """The scores of one block's texts from the prices of its runs and the counts of
        its words."""
        priced = known[known["prices"].notna()].sort_values("bucket")
        runs = _run_counts(rows)[0]
        prices = np.empty(len(runs))
        prices[_by_bucket(runs, buckets)[0]] = np.frombuffer(b"".join(priced["prices"]), np.float32)
        counted = known[known["prices"].isna()].sort_values("key")
        word, times = np.append(counted["key"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(counted["n"].to_numpy(np.int64), 0)
        out = []
        for part in slices([rows], max_chars=PART_CHARS):
            own = split_words(part["text"], lower=True)
            keys = (own.hashes | _WORD_BIT).view(np.int64)
            at = _places(word[:-1], keys)
            c = np.where(word[at] == keys, times[at], 0)
            add = lambda values, of: np.bincount(of, values, len(part)).astype(float)
            every, size = byte_runs(part["text"])
            out.append(pd.DataFrame({
                "doc_id": part["doc_id"], "n_tokens": np.diff(own.first) + 1,
                "n_known": add(c > 0, own.text_of).astype(np.int64) + (ends > 0), "train_tokens": tokens,
                "base_score": add(np.log10((c + 1) / below), own.text_of) + np.log10((ends + 1) / below),
                "score": add(prices[_places(runs, every)], np.repeat(np.arange(len(part)), size)),
                "n_bytes": size - 1}))
        return pd.concat(out)
    return score


def score_texts(docs: DataFrame, is_training: Column, block_chars: int = 16_000_000) -> DataFrame:
    """Log10 probabilities of each text under two models of the training rows.

    ``score`` is by the bit model and covers the ``n_bytes`` UTF-8 bytes of the text and
    its end.  ``base_score`` is by single tokens (words with A-Z in lower case, then an
    end): the sum of log10((c + 1) / (N + V + 1)), where c is the token's count, N that of
    all and V that of distinct tokens in training.  ``n_known`` tokens have c > 0, and
    ``train_tokens`` is N.  Words are counted by 63-bit hashes.

    A null text is empty: one token and no bytes.  Repeated rows are each scored and,
    in training, each counted; a null doc_id is passed on.  No rows give no rows; other
    columns are ignored.

    Texts are dealt into blocks of about ``block_chars``, and their runs of bytes into twice
    as many buckets.
    """
    texts = docs.select(F.col("doc_id").cast("string"), "text", F.coalesce(is_training, F.lit(False)).alias("training"))
    counts = materialize(texts.select("text", "training").mapInPandas(_count, "key long, n long")
                         .groupBy("key").agg(F.sum("n").alias("n")))
    short = F.col("key").between(0, int(_WORD_BIT) - 1)
    words = counts.where(~short)
    total = words.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("all")).first()
    # Three bytes in a row: some hundred thousand kinds in ordinary text, and 2**24 at most.
    triples = counts.where(short).toPandas().sort_values("key")
    keys, n = triples["key"].to_numpy(np.int64).view(np.uint64), triples["n"].to_numpy(np.int64)
    common = [Followers(*_sum_equal(_context(keys, order), n)) for order in range(1, COMMON + 1)]
    size = texts.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 100).alias("chars"),
                     F.count_if("training").alias("ends")).first()
    ends, blocks = size["ends"], ceil((size["chars"] or 1) / block_chars)
    tasks = max(blocks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # All uses of this take all its columns, so that Spark moves the texts once.
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block")
    dealt = texts.select("doc_id", "text", "training", place).repartition(tasks, "block")
    prices = (dealt.groupBy("block").applyInPandas(_ask(2 * blocks), "block int, bucket int, runs binary, times binary")
              .groupBy("bucket").applyInPandas(_price(common), "block int, bucket int, prices binary"))
    known = dealt.mapInPandas(_words_of_blocks, "key long, block int").join(words, "key")
    # Without nulls among them, pandas keeps the 64-bit keys as they are.
    zero, none = F.lit(0).cast("long"), F.lit(None)
    answers = (prices.select("block", "bucket", "prices", zero.alias("key"), zero.alias("n"))
               .union(known.select("block", F.lit(0), none.cast("binary"), "key", "n")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (dealt.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInPandas(_score(2 * blocks, total["all"] + ends, total["distinct"] + (ends > 0), ends),
                           "doc_id string, n_tokens long, n_known long, train_tokens long, base_score double, "
                           "score double, n_bytes long").withColumn("doc_id", F.col("doc_id").cast(kind)))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every text of the ``documents`` table, learned from six of seven folds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    kept = held_out(F.col("doc_id"), folds=7, fold=2)
    return (score_texts(docs, ~kept).withColumn("held_out", kept)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes"))
