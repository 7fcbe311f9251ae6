"""Encode texts into SentencePiece ids with the n best segmentations, and decode.

A text is a lattice of vocabulary pieces.  A forward Viterbi pass gives the best
score from the start to every place; a backward A* search uses these scores as exact
estimates of what is left, so it yields segmentations in order of score.  No piece
goes beyond one word, so each distinct word is looked at once per task, and the n best
of a text are put together from those of the words that cost least to change.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

_SCHEMA = "doc_id long, rank int, score double, ids array<int>, exact boolean"
#: Letters, or other characters, with the spaces before them: what no piece
#: of a vocabulary split by script goes beyond.
_WORD = re.compile(r" *[^\W\d_¹²³]+| *(?:[^\w \n]|[\d_¹²³])+|\n| +")


@dataclass(frozen=True)
class Vocabulary:
    """``pieces`` holds (text with plain spaces, score, id); ``byte_ids`` the ids
    that spell out a character without a piece; ``spelling`` each id's bytes."""

    pieces: list[tuple[str, float, int]]
    byte_ids: list[int]
    spelling: list[bytes]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, byte_ids, spelling = [], [0] * 256, [b""] * model.get_piece_size()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                byte_ids[value], spelling[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = piece.replace("▁", " ")
                if _WORD.fullmatch(text) is None:
                    raise ValueError(f"piece {i} goes beyond one word")
                pieces.append((text, model.get_score(i), i))
                spelling[i] = text.encode()
        if len(set(byte_ids)) < 256:
            raise ValueError("the vocabulary must have a piece for every byte")
        return cls(pieces, byte_ids, spelling)


#: Scores are added up as whole numbers of this part of one, so that equal sums are equal
#: in whatever order they came about.  Else a search would try all of very many equal ways.
#: Doubles hold these sums exactly as long as a word scores above -2**33.
_UNIT = 2.0 ** -20


class Lattice:
    """Searches the piece lattice of words."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes = vocabulary.byte_ids
        self.single = {text for text, _, _ in vocabulary.pieces if len(text) == 1}
        self.unknown = min((score for _, score, _ in vocabulary.pieces), default=0.0) - 10
        self.unknown_units = float(round(self.unknown / _UNIT))
        self.pieces = ahocorasick.Automaton()
        for text, score, i in vocabulary.pieces:
            self.pieces.add_word(text, (len(text), float(round(score / _UNIT)), (i,)))
        self.pieces.make_automaton()

    def forward(self, word: str) -> tuple[list[list], list[float]]:
        """The pieces (start, score, ids) ending at each place of the word, and the
        best score from the start to there, in units."""
        edges: list[list] = [[] for _ in range(len(word) + 1)]
        for last, (size, score, ids) in self.pieces.iter(word):
            edges[last + 1].append((last + 1 - size, score, ids))
        best = [0.0]
        for end, char in enumerate(word, 1):
            if char not in self.single:
                edges[end].append((end - 1, self.unknown_units, tuple(self.bytes[b] for b in char.encode())))
            best.append(max([best[start] + score for start, score, _ in edges[end]]))
        return edges, best

    def best_two(self, word: str) -> tuple[float, list[int], float]:
        """The best score and ids, and how much the second best scores less."""
        none, size = -np.inf, len(word)
        top, second, back = [0.0] + [none] * size, [none] * (size + 1), [(0, ())] * (size + 1)
        if self.single.issuperset(word):
            edges = self.pieces.iter(word)  # in order of their ends
        else:
            edges = [(end - 1, (end - start, score, ids)) for end, own in enumerate(self.forward(word)[0])
                     for start, score, ids in own]
        for last, (length, score, ids) in edges:
            end = last + 1
            start = end - length
            value, other = top[start] + score, second[start] + score
            if value > top[end]:
                value, top[end] = top[end], value
                back[end] = start, ids
            if value > second[end]:
                second[end] = value
            if other > second[end]:
                second[end] = other
        pieces: list[tuple[int, ...]] = []
        place = size
        while place:
            place, ids = back[place]
            pieces.append(ids)
        return top[-1] * _UNIT, [i for ids in reversed(pieces) for i in ids], (top[-1] - second[-1]) * _UNIT

    def best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best (score, ids), or all if there are fewer."""
        edges, forward = self.forward(word)
        found, order = [], count()
        heap = [(-forward[-1], len(word), 0, 0.0, None)]
        while heap and len(found) < n:
            cost, place, _, behind, path = heapq.heappop(heap)
            if place == 0:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((-cost * _UNIT, ids))
                continue
            for start, score, piece in edges[place]:
                heapq.heappush(heap, (-(behind + score + forward[start]), start, next(order),
                                      behind + score, (piece, path)))
        return found


class _Words(dict):
    """Numbers of words' best segmentations, in tables of ids, scores and the loss
    that comes with the next best."""

    def __init__(self, lattice: Lattice):
        self.lattice = lattice
        self.ids, self.begin, self.score, self.loss = array("i"), array("q", [0]), array("d"), array("d")
        self.others: dict[str, list[tuple[float, int]]] = {}

    def _add(self, score: float, ids: list[int], loss: float) -> int:
        self.ids.extend(ids)
        self.begin.append(len(self.ids))
        self.score.append(score)
        self.loss.append(loss)
        return len(self.score) - 1

    def __missing__(self, word: str) -> int:
        self[word] = number = self._add(*self.lattice.best_two(word))
        return number

    def worse(self, word: str, n: int) -> list[tuple[float, int]]:
        """(loss, number) of the segmentations from the second to the ``n``-th."""
        if word not in self.others:
            (top, _), *rest = self.lattice.best(word, n)
            self.others[word] = [(top - score, self._add(score, ids, 0.0)) for score, ids in rest]
        return self.others[word]

    def variants(self, words: list[str], loss: np.ndarray, n: int) -> list[dict[int, int]]:
        """The ``n`` cheapest ways to replace words' segmentations: number by place.
        Only the n - 1 words with the smallest ``loss`` can take part."""
        places = np.argpartition(loss, n - 2)[:n - 1] if len(loss) >= n else np.arange(len(loss))
        ways: list[tuple[float, dict[int, int]]] = [(0.0, {})]
        for place in places.tolist():
            more = [(cost + extra, way | {place: number}) for extra, number in self.worse(words[place], n)
                    for cost, way in ways]
            ways = heapq.nsmallest(n, ways + more, key=lambda w: w[0])
        return [way for _, way in ways]


def _gather(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs values[begin:begin + size], joined."""
    ends = np.cumsum(size)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + size, size)]


def _texts(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[tuple[list, list]]:
    """Ids and texts in parts of about ``most`` characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids.append(doc_id)
            texts.append(text)
            size += len(text or "")
            if size >= most:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def encode(docs: DataFrame, vocabulary: Vocabulary, n: int = 1, words_kept: int = 300_000) -> DataFrame:
    """The ``n`` best segmentations of each text: doc_id, rank (from 1), score, ids
    and ``exact`` (whether decoding the ids gives the text back).

    Null texts count as empty; an empty text has one segmentation, without ids.
    Texts with fewer segmentations have fewer rows.  Among equal scores the order is
    fixed but has no meaning.  Repeated rows are each encoded; other columns are
    ignored.  ``words_kept`` bounds a task's memory of words, not the result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary)
        known = _Words(lattice)
        letters = np.frombuffer(b"".join(vocabulary.spelling), dtype=np.uint8)
        spelled = np.array([len(s) for s in vocabulary.spelling])
        letter_at = np.cumsum(spelled) - spelled
        for doc_ids, texts in _texts(batches, 1_000_000):
            if len(known) > words_kept:
                known = _Words(lattice)
            rows = [_WORD.findall(" " + t) if t else [] for t in texts]
            out, owner, ranks = [], [], []
            numbered = [np.fromiter(map(known.__getitem__, row), np.int64, len(row)) for row in rows]
            loss = np.array(known.loss)
            for i, (row, numbers) in enumerate(zip(rows, numbered)):
                for rank, way in enumerate(known.variants(row, loss[numbers], n) if n > 1 else [{}], 1):
                    changed = numbers.copy() if way else numbers
                    for place, number in way.items():
                        changed[place] = number
                    out.append(changed)
                    owner.append(i)
                    ranks.append(rank)
            ids, begin, score = (np.array(x) for x in (known.ids, known.begin, known.score))
            sizes = np.array([len(x) for x in out])
            numbers = np.concatenate(out)
            length = begin[numbers + 1] - begin[numbers]
            tokens = _gather(ids, begin[numbers], length)
            ends = np.concatenate(([0], np.cumsum(sizes)))
            total = np.bincount(np.repeat(np.arange(len(out)), sizes), score[numbers], len(out)).astype(float)
            at = np.concatenate(([0], np.cumsum(length)))[ends]
            text = _gather(letters, letter_at[tokens], spelled[tokens]).tobytes()
            text_at = np.concatenate(([0], np.cumsum(spelled[tokens])))[at]
            exact = [text[a + 1:b] == (texts[i] or "").encode() for i, a, b in zip(owner, text_at, text_at[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_ids[i] for i in owner], pa.int64()), pa.array(ranks, pa.int32()),
                 pa.array(total),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(tokens, pa.int32())),
                 pa.array(exact, pa.bool_())], names=["doc_id", "rank", "score", "ids", "exact"])

    return docs.select("doc_id", "text").mapInArrow(run, _SCHEMA)


def decode(ids: Iterable[int], vocabulary: Vocabulary) -> str:
    """The text of a segmentation."""
    return b"".join(vocabulary.spelling[i] for i in ids)[1:].decode("utf-8", "replace")


def document_segmentations(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """The three best segmentations of every text of the ``documents`` table.
    ``model`` is by default the 32k vocabulary in the folder TOKENIZER_DIR names."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), Vocabulary.load(path), n=3)
