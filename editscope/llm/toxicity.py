"""Toxicity scores from compression distance to toxic and to ordinary text."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.llm.common import id_and_text

#: At most so many labelled documents of each class are read to train: those with the smallest hash of their id.
TRAIN_TOXIC, TRAIN_ORDINARY = 2_000, 5_000
#: Words of a window, bytes of the shared and of the own part of a dictionary, compression level.
WINDOW_WORDS, SHARED_BYTES, OWN_BYTES, LEVEL = 12, 12_000, 3_000, 6
#: A word or stem belongs to toxic text from this log-likelihood ratio and this ratio of document frequencies.
MIN_G2, MIN_LIFT = 30.0, 4.0
#: Letters of a stem: insults of inflected languages differ in their endings, and each form alone is rare.
STEM_LETTERS = range(4, 11)

_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibration of document features to a probability."""

    toxic: bytes
    ordinary: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scorer(self) -> Scorer:
        return Scorer(self)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=WINDOW_WORDS * 6, dict_size=len(content), format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class Scorer:
    """Compresses windows with both dictionaries; lives in one Python worker."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._toxic, self._ordinary = _compressor(model.toxic), _compressor(model.ordinary)

    def features(self, text: str) -> list[float]:
        """What the toxic dictionary saves over the ordinary one, by window of the whole text."""
        words = text.lower().split()
        saved = np.array([
            len(self._ordinary.compress(window)) - len(self._toxic.compress(window))
            for window in (
                " ".join(words[i : i + WINDOW_WORDS]).encode() for i in range(0, len(words), WINDOW_WORDS)
            )
        ] or [0], float)
        hits, n = saved >= 3, len(saved)
        return [hits.mean(), (saved >= 5).mean(), saved.clip(0).mean(), saved.mean(), hits.sum() / n**0.5, n**-0.5]

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        x = np.array([self.features(text) for text in texts]).reshape(-1, 6)
        return _probability(np.c_[(x - self._model.mean) / self._model.scale, np.ones(len(x))], self._model.weights)


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))


def _distinct_families(texts: Iterable[str]) -> list[str]:
    """One text of each family of near copies: those with the same smallest hash of four words."""
    seen, out = set(), []
    for text in texts:
        words = text.lower().split()
        family = min((zlib.crc32(" ".join(words[i : i + 4]).encode()) for i in range(max(1, len(words) - 3))))
        if family not in seen:
            seen.add(family)
            out.append(text)
    return out


def _words_and_stems(text: str) -> set[str]:
    """The words of a text and their stems."""
    words = set(_LETTERS.findall(text.lower()))
    return words | {word[:n] for word in words for n in STEM_LETTERS if n < len(word)}


def _joined(words: Iterable[str], size: int) -> tuple[bytes, int]:
    """As many of the words as fit in ``size`` bytes, and how many these are."""
    out, used = [], 0
    for word in words:
        used += len(word.encode()) + 1
        if used > size:
            break
        out.append(word)
    return (" ".join(out) + " ").encode(), len(out)


def train(toxic: Iterable[str], ordinary: Iterable[str]) -> ToxicityModel:
    """Train both dictionaries and the calibration.

    Both dictionaries hold the same common words; one adds the words and stems that
    set toxic text apart, the other as many further ordinary words.  So ordinary
    windows compress to the same length with either, and what differs is toxic.
    """
    toxic, ordinary = _distinct_families(toxic), _distinct_families(ordinary)
    n_toxic, n_ordinary = max(1, len(toxic)), max(1, len(ordinary))
    in_toxic = Counter(word for text in toxic for word in sorted(_words_and_stems(text)))
    in_ordinary = Counter(word for text in ordinary for word in _words_and_stems(text) if word in in_toxic)
    plain = Counter(word for text in ordinary for word in sorted(set(_LETTERS.findall(text.lower()))))

    def lift(word: str) -> float:
        return (in_toxic[word] + 0.5) / n_toxic / ((in_ordinary[word] + 0.5) / n_ordinary)

    def g2(word: str) -> float:
        a, b = in_toxic[word], in_ordinary[word]
        expected = (a + b) * n_toxic / (n_toxic + n_ordinary)
        return 2 * (a * math.log(a / expected) + (b * math.log(b / (a + b - expected)) if b else 0))

    # Of a word and its stems the one that tells most stays, of equal ones the longest.
    marked: list[str] = []
    telling = (word for word in in_toxic if lift(word) >= MIN_LIFT and g2(word) >= MIN_G2)
    for word in sorted(telling, key=lambda word: (-g2(word), -len(word), word)):
        if not any(word.startswith(other) or other.startswith(word) for other in marked):
            marked.append(word)
    common = [word for word, _ in plain.most_common() if lift(word) < 1.5]
    shared, used = _joined(common, SHARED_BYTES)
    own, _ = _joined(marked, OWN_BYTES)
    other = _joined(common[used:], len(own))[0].ljust(len(own))
    model = ToxicityModel(own + shared, other + shared, np.zeros(6), np.ones(6), np.zeros(7))

    scorer, labels = model.scorer(), np.r_[np.ones(len(toxic)), np.zeros(len(ordinary))]
    if not len(labels):
        model.weights[-1] = -50
        return model
    x = np.array([scorer.features(text) for text in [*toxic, *ordinary]])
    model.mean, model.scale = x.mean(0), x.std(0) + 1e-9
    x = np.c_[(x - model.mean) / model.scale, np.ones(len(x))]
    for _ in range(30):  # Newton steps of a lightly regularised logistic regression
        p = _probability(x, model.weights)
        slope = x.T @ (p - labels) + 0.1 * model.weights
        model.weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(7), slope)
    return model


def train_from_table(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents (``TRAIN_TOXIC``, ``TRAIN_ORDINARY``)."""
    texts = id_and_text(docs, id_col, text_col)
    marks = labels.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    read = []
    for label, size in ((1, TRAIN_TOXIC), (0, TRAIN_ORDINARY)):
        chosen = marks.where(F.col("label") == label).select("doc_id").distinct()
        chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        rows = texts.join(F.broadcast(chosen), "doc_id").toArrow()
        read.append(rows.sort_by("doc_id")["text"].to_pylist())
    return train(*read)


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, score, predicted`` of every whole text; ``predicted`` is 1 from ``threshold``.

    Null and empty texts get the score of a text without any toxic window.
    Repeated rows and null ids are kept; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            score = scorer.scores(text.as_py() for text in batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id bigint, score double, predicted int")
