"""Language identification by unigram pieces, summed over all segmentations."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from editscope.llm.common import id_and_text

VOCABULARY_FILE = "piece_bpe_32k.model"
#: Training reads at most so many documents of each language (those with the smallest hash of
#: their id) and the most frequent words in them, for each language by itself.
TRAIN_DOCS, TRAIN_WORDS = 1_000, 15_000
#: Letter runs longer than this are scored in parts.
PART = 32
LONGEST_PIECE = 12
CACHE_SIZE = 300_000
#: A text's mean log chance counts so many ordinary letters (-2 each) too: a few odd words condemn no short text.
MILD_LETTERS = 20
_LETTERS = re.compile(r"[^\W\d_]+")
_START = "▁"  # how the vocabulary marks the start of a word
UNDETERMINED = "und"


def load_pieces(path: str | None = None) -> list[str]:
    """The lower-case letter pieces of a public vocabulary."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= LONGEST_PIECE and re.fullmatch(rf"{_START}?[^\W\d_]+", p))


class Lattice:
    """Finds the pieces of many words at once by hashes of their characters."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces) + 1  # the last id stands for any single character that is no piece
        keys = np.array([self._key(np.array([[ord(c) for c in p]], np.uint64))[0] for p in pieces], np.uint64)
        self._bits = max(8, (8 * len(pieces)).bit_length())
        self._slots = np.full(1 << self._bits, -1, np.int32)
        self._keys = keys
        for i, slot in enumerate(self._slot(keys).tolist()):
            while self._slots[slot] >= 0:
                slot = (slot + 1) & ((1 << self._bits) - 1)
            self._slots[slot] = i

    @staticmethod
    def _key(characters: np.ndarray) -> np.ndarray:
        key = np.zeros(len(characters), np.uint64)
        for column in characters.T:
            key = key * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1)
        return key

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed >> np.uint64(64 - self._bits)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots, out = self._slot(keys), np.full(len(keys), -1, np.int64)
        at = np.arange(len(keys))
        while len(at):
            there = self._slots[slots]
            hit = (there >= 0) & (self._keys[there] == keys[at])
            out[at[hit]] = there[hit]
            on = (there >= 0) & ~hit
            at, slots = at[on], (slots[on] + 1) & ((1 << self._bits) - 1)
        return out

    def pieces(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each word length: the words' positions, and piece ids ``[word, end, length]`` (-1: none)."""
        sizes = np.array([len(w) for w in words])
        for size in np.unique(sizes):
            members = np.flatnonzero(sizes == size)
            for at in range(0, len(members), 1 << 14):
                some = members[at : at + (1 << 14)]
                characters = np.array([words[i] for i in some], f"U{size}").view(np.uint32).reshape(len(some), size)
                characters = characters.astype(np.uint64)
                ids = np.full((len(some), size + 1, min(size, LONGEST_PIECE) + 1), -1, np.int64)
                for end in range(1, size + 1):
                    for length in range(1, min(end, LONGEST_PIECE) + 1):
                        ids[:, end, length] = self._find(self._key(characters[:, end - length : end]))
                single = ids[:, 1:, 1]
                single[single < 0] = self.size - 1
                yield some, ids


def _parts(word: str) -> list[str]:
    return [(_START if i == 0 else "") + word[i : i + PART] for i in range(0, len(word), PART)]


def _forward(ids: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """``[word, position, language]``: the chance of the characters so far, over all segmentations."""
    sums = np.zeros((ids.shape[0], ids.shape[1], chance.shape[1]))
    sums[:, 0] = 1
    for end in range(1, ids.shape[1]):
        for length in range(1, min(end, ids.shape[2] - 1) + 1):
            rows = np.flatnonzero(ids[:, end, length] >= 0)
            sums[rows, end] += sums[rows, end - length] * chance[ids[rows, end, length]]
    return sums


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    chance: np.ndarray  # [piece, language]; the last row is for a character that is no piece

    def identifier(self) -> Identifier:
        return Identifier(self)


class Identifier:
    """Scores texts; remembers the log chance of words seen before."""

    def __init__(self, model: LanguageModel):
        self._model, self._lattice = model, Lattice(model.pieces)
        self._known: dict[str, int] = {}
        self._logs = np.zeros((0, len(model.languages)))

    def _learn(self, words: list[str]) -> None:
        parts = [part for word in words for part in _parts(word)]
        logs = np.zeros((len(parts), len(self._model.languages)))
        for some, ids in self._lattice.pieces(parts):
            logs[some] = np.log(_forward(ids, self._model.chance)[:, -1])
        owner = np.repeat(np.arange(len(words)), [len(range(0, len(w), PART)) for w in words])
        total = np.zeros((len(words), logs.shape[1]))
        np.add.at(total, owner, logs)
        self._known.update(zip(words, range(len(self._logs), len(self._logs) + len(words)), strict=True))
        self._logs = np.concatenate([self._logs, total])

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of each text, its posterior chance, and the log chance that it gives a letter.

        The posterior compares the learned languages only (all being as likely
        before); a text in none of them shows in the chance of its letters.
        """
        words = [_LETTERS.findall(text.lower()) for text in texts]
        if len(self._known) > CACHE_SIZE:
            self._known, self._logs = {}, self._logs[:0]
        if fresh := list({w for some in words for w in some} - self._known.keys()):
            self._learn(fresh)
        names, scores, letters = [], np.zeros(len(texts)), np.full(len(texts), np.nan)
        for i, some in enumerate(words):
            if not some or not self._model.languages:
                names.append(UNDETERMINED)
                continue
            logs = self._logs[np.fromiter(map(self._known.__getitem__, some), np.int64, len(some))].sum(0)
            best = int(logs.argmax())
            names.append(self._model.languages[best])
            scores[i] = 1 / np.exp(logs - logs[best]).sum()
            letters[i] = (logs[best] - 2 * MILD_LETTERS) / (sum(map(len, some)) + MILD_LETTERS)
        return names, scores, letters


def train(counts: dict[str, dict[str, int]], pieces: list[str], rounds: int = 4) -> LanguageModel:
    """Piece chances of each language from word counts by expectation maximisation.

    Each round weighs every piece by its share in all segmentations of each
    word; all languages share a little of the pieces' overall frequency, so a
    piece that a language hasn't shown keeps a chance.
    """
    languages = sorted(counts)
    words = sorted({word for some in counts.values() for word in some})
    if not words:
        return LanguageModel([], pieces, np.zeros((len(pieces) + 1, 0)))
    parts, lattice = [(part, i) for i, word in enumerate(words) for part in _parts(word)], Lattice(pieces)
    often = np.array([[counts[g].get(word, 0) for g in languages] for word in words], float)
    weight = often[[i for _, i in parts]]
    found = list(lattice.pieces([part for part, _ in parts]))
    chance = np.full((lattice.size, len(languages)), 1 / lattice.size)
    for _ in range(rounds):
        expected = np.zeros_like(chance)
        for some, ids in found:
            ahead, back = _forward(ids, chance), np.zeros((len(some), ids.shape[1], len(languages)))
            back[:, -1] = weight[some] / ahead[:, -1]
            for end in range(ids.shape[1] - 1, 0, -1):
                for length in range(1, min(end, ids.shape[2] - 1) + 1):
                    rows = np.flatnonzero(ids[:, end, length] >= 0)
                    piece = ids[rows, end, length]
                    onward = chance[piece] * back[rows, end]
                    back[rows, end - length] += onward
                    np.add.at(expected, piece, ahead[rows, end - length] * onward)
        shared = expected.sum(1, keepdims=True) + 0.1
        expected = expected / expected.sum(0).clip(1e-9) + 0.01 * shared / shared.sum()
        chance = expected / expected.sum(0)
    return LanguageModel(languages, pieces, chance)


def train_from_table(
    docs: DataFrame,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on a bounded sample of the rows whose language is known (``TRAIN_DOCS``, ``TRAIN_WORDS``)."""
    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(lang_col).cast("string").alias("lang")
    )
    # Only hashes low enough to be chosen are ranked: about four times the sample, however large a language is.
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    often = known.groupBy("lang").agg(F.count("*").alias("often"))
    # One row for each language: no more than the model has columns, and every task holds the model.
    low = known.join(F.broadcast(often), "lang").where(place * F.col("often") <= 4 * TRAIN_DOCS).drop("often")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = low.withColumn("n", F.row_number().over(order)).where(F.col("n") <= TRAIN_DOCS).drop("n")
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    most = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    rows = (
        id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("lang", words.alias("word"))
        .groupBy("lang", "word").count().withColumn("n", F.row_number().over(most)).where(F.col("n") <= TRAIN_WORDS)
        .select("lang", "word", "count").collect()
    )
    counts: dict[str, dict[str, int]] = {}
    for lang, word, n in rows:
        counts.setdefault(lang, {})[word] = n
    return train(counts, load_pieces(vocabulary))


def identify_documents(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """``lang_pred``, ``score`` and ``letter_log`` of every whole text, after its id or the columns named in ``keep``.

    ``letter_log`` is the mean log chance of a letter in the language found.
    A null text and one without a letter are ``und`` with score 0 and no ``letter_log``.  Repeated
    rows and null ids are kept; an empty table gives an empty result.
    """
    kept = docs.select(*(keep or [id_col])).schema
    schema = StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("letter_log", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = model.identifier()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                names, scores, letters = identifier.identify([text or "" for text in part[text_col].to_pylist()])
                columns = {name: part[name] for name in kept.names}
                yield pa.RecordBatch.from_pydict(
                    columns | {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64()),
                               "letter_log": pa.array(letters, pa.float64(), from_pandas=True)}
                )

    return docs.select(*dict.fromkeys([*kept.names, text_col])).mapInArrow(run, schema)
