"""Language identification by error-correcting output codes.

Each language has a codeword of +1/-1 bits.  A binary classifier per bit, over
hashed character trigrams, says to which side a text belongs.  Decoding sums a
logistic loss between the classifiers' margins and each codeword, weighted by how
well each classifier did on its training texts, and takes the nearest codeword; a
narrow win is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.words import mix, slices

UNDETERMINED = "und"
BUCKETS = 1 << 16


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def trigrams(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams of lower-cased letters (any other character counts
    as a space; trigrams need a letter in their first two places) and each one's text."""
    parts = [t.lower() if isinstance(t, str) else "" for t in texts]
    line = " " + "  ".join(parts) + "  "
    points = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    letter = _letters()[points]
    points[~letter] = 32
    keep = letter[:-2] | letter[1:-1]
    codes = (points[:-2] << np.uint64(42)) ^ (points[1:-1] << np.uint64(21)) ^ points[2:]
    text_of = np.repeat(np.arange(len(parts)), [len(p) + 2 for p in parts])[:len(codes)]
    return (mix(codes[keep]) % np.uint64(BUCKETS)).astype(np.int64), text_of[keep[:len(text_of)]]


def codewords(n: int) -> np.ndarray:
    """``n`` codewords as rows of +1/-1: all distinct splits for up to five
    classes, else ten splits per doubling of ``n`` drawn with a fixed seed."""
    if n <= 5:
        bits = [[1 if not i or split >> (i - 1) & 1 else -1 for i in range(n)]
                for split in range(2 ** max(n - 1, 0) - 1)]
        return np.array(bits, dtype=np.float64).reshape(-1, n).T
    draw = np.random.default_rng(7)
    half = np.where(np.arange(n) % 2 == 0, 1.0, -1.0)
    return np.stack([draw.permutation(half) for _ in range(int(np.ceil(10 * np.log2(n))))], axis=1)


@dataclass
class LanguageModel:
    """``weights``: a column of trigram log-odds for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weight: np.ndarray

    def predict(self, texts: Iterable[str | None], margin: float = 0.1) -> pd.DataFrame:
        texts = list(texts)
        grams, text_of = trigrams(texts)
        counts = np.bincount(text_of, minlength=len(texts))
        out = pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0, "ambiguous": False})
        rows = np.flatnonzero(counts)
        if not len(rows) or not self.languages:
            return out
        begin = np.cumsum(counts)[rows] - counts[rows]
        odds = np.add.reduceat(self.weights[grams], begin, axis=0) / np.sqrt(counts[rows])[:, None]
        loss = np.logaddexp(0, -odds[:, None, :] * self.code[None]) @ self.bit_weight
        near = np.exp(loss.min(axis=1, keepdims=True) - loss)
        near /= near.sum(axis=1, keepdims=True)
        best = near.argmax(axis=1)
        top = np.sort(near, axis=1)
        out.loc[rows, "lang_pred"] = np.array(self.languages, dtype=object)[best]
        out.loc[rows, "score"] = top[:, -1]
        if len(self.languages) > 1:
            out.loc[rows, "ambiguous"] = top[:, -1] - top[:, -2] < margin
        return out


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts per language of one partition."""
    total: dict[str, np.ndarray] = {}
    for part in slices(batches):
        for lang, rows in part.groupby("lang"):
            grams, _ = trigrams(rows["text"])
            total[lang] = total.get(lang, 0) + np.bincount(grams, minlength=BUCKETS)
    for lang, counts in total.items():
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": counts[seen]})


def fit(labelled: DataFrame, texts_per_language: int = 10_000) -> LanguageModel:
    """Learn from rows of (text, lang); rows with a null in either are left out.

    A language with more than ``texts_per_language`` texts is represented by about
    that many, chosen by a hash of the text; the trigram counts of the chosen texts
    are summed by Spark.  Languages are taken to be a closed list (hundreds at
    most), as their counts form the model.  No rows give a model that answers
    ``und`` for every text.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, texts_per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    table = (chosen.mapInPandas(_count, "lang string, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, table["lang"].to_numpy(dtype=str)), table["bucket"]] = table["n"]
    rates = (counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * BUCKETS)
    code = codewords(len(languages))
    side = lambda sign: ((code == sign).T @ rates) / np.maximum((code == sign).sum(axis=0), 1)[:, None]
    weights = (np.log(side(1)) - np.log(side(-1))).T if code.shape[1] else np.zeros((BUCKETS, 0))
    # How far the classifier of a bit tells its two sides apart, per trigram.
    apart = np.array([min(code[i, b] * (rates[i] @ weights[:, b]) for i in range(len(languages)))
                      for b in range(code.shape[1])])
    strength = np.clip(apart, 1e-3, None)
    return LanguageModel(languages, code, weights.astype(np.float32), strength / max(strength.sum(), 1e-9) * len(strength))


def prediction(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred, score (0 to 1) and ambiguous for each whole text."""
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [model.predict(part["text"]) for part in slices([texts.to_frame("text")])]
        return pd.concat(parts, ignore_index=True) if parts else model.predict([])

    return predict(text)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Columns doc_id, lang_pred, score (0 to 1) and ambiguous for each row.

    Only the text is looked at, whole.  A null text and one without letters get
    ``und`` with score 0.  Equal losses go to the first language in order of name.
    Repeated rows each get a row; other columns are ignored.
    """
    return (docs.select("doc_id", prediction(F.col("text"), model).alias("found"))
            .select("doc_id", "found.*"))


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a determinable language."""
    found = prediction(F.col("text"), model)
    return docs.where(found["lang_pred"] != UNDETERMINED)


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four of five folds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return (identify(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous"))
