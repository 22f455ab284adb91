"""Main text of web pages: a bidirectional LSTM in numpy labels every text block of a page."""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.llm.common import string_buffers, word_hashes

#: Pages read to train on: those with the smallest hash of their id, up to a megabyte each.
TRAIN_PAGES, TRAIN_PAGE_BYTES = 400, 1 << 20
#: Blocks that the network reads together, padding included, and blocks in one piece of a training page.
BATCH_BLOCKS, TRAIN_BLOCKS = 1 << 15, 200
PATH_SIZE, WORD_SIZE, NUMBERS, HIDDEN = 64, 24, 4, 16
INPUTS = PATH_SIZE + WORD_SIZE + NUMBERS

#: Elements that belong to the running text of their block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
SILENT = "script|style|noscript|template|svg|math|iframe|object|textarea|select|title"
#: Elements that a new one of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

_TEXT_ELEMENTS = frozenset("p li h1 h2 h3 h4 h5 h6 blockquote pre dt dd figcaption".split())

#: Names of elements, classes and ids that usually hold the article, and those that hold anything else.
CONTENT_NAMES = "article main content post entry story body text blog news".split()
ARTICLE_NAMES = frozenset(CONTENT_NAMES[:6])
OTHER_NAMES = (
    "nav header footer aside form menu sidebar ad ads advert promo sponsor banner comment comments reply cookie notice "
    "alert share social related widget breadcrumb pagination login newsletter subscribe popup copyright toolbar button"
).split()

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<({SILENT})\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-z][a-z0-9-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
#: Class names that say what else the page has, as in "has-sidebar".
_MODIFIERS = re.compile(r"\b(?:has|with|without|no|show|hide)[-_][\w-]+")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


@dataclass
class Block:
    """A run of text without a block element inside; ``path`` has the names of each open element from the outside in."""

    path: tuple[tuple[str, ...], ...]
    text: str
    linked: int = 0  # characters inside links


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space collapsed."""
    out: list[Block] = []
    open_: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked = depth = at = 0

    def text(raw: str) -> None:
        nonlocal linked
        if raw:
            decoded = html.unescape(raw) if "&" in raw else raw
            pieces.append(decoded)
            linked += len(decoded) if depth else 0

    def close() -> None:
        nonlocal linked
        if pieces:
            if joined := " ".join("".join(pieces).split()):
                out.append(Block(tuple(names for _, names in open_), joined, linked))
            pieces.clear()
            linked = 0

    for token in _TOKEN.finditer(page):
        text(page[at : token.start()])
        at, tag = token.end(), (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        elif tag in INLINE:
            depth = max(0, depth + (-1 if token[2] else 1)) if tag == "a" else depth
        elif tag not in VOID:
            close()
            if token[2]:
                for i in range(len(open_) - 1, -1, -1):
                    if open_[i][0] == tag:
                        del open_[i:]
                        break
            else:
                if tag in SELF_CLOSING and open_ and open_[-1][0] == tag:
                    open_.pop()
                names = " ".join(filter(None, (x for found in _NAMES.findall(token[4]) for x in found)))
                open_.append((tag, (tag, *re.findall(r"[a-z]+", _MODIFIERS.sub(" ", names.lower())))))
    text(page[at:])
    close()
    return out


def telling_names(path: tuple[tuple[str, ...], ...]) -> set[str]:
    """All names on a path but those that say nothing about a block.

    Names of the page's own body describe the page, and a header inside an
    article is part of it.
    """
    names: set[str] = set()
    for own in path:
        if own[0] in ("html", "body"):
            continue
        names |= set(own) - {"div"} - ({"header"} if names & ARTICLE_NAMES else set())
    return names


@dataclass
class Inputs:
    """Turns the blocks of a page into the numbers that the network reads.

    Only ``names`` count (None: all): one that no training page had would share
    its places with names that mean something.
    """

    names: set[str] | None = None
    _paths: dict[tuple[tuple[str, ...], ...], np.ndarray] = field(default_factory=dict)

    def _path(self, path: tuple[tuple[str, ...], ...]) -> np.ndarray:
        if (vector := self._paths.get(path)) is None:
            if len(self._paths) > 50_000:
                self._paths.clear()
            vector = np.zeros(PATH_SIZE, np.float32)
            names = telling_names(path)
            for name in names if self.names is None else names & self.names:
                h = zlib.crc32(name.encode())
                vector[h % PATH_SIZE] += 1
                vector[(h >> 8) % PATH_SIZE] += 1
            self._paths[path] = vector
        return vector

    def page(self, some: list[Block]) -> np.ndarray:
        x = np.zeros((len(some), INPUTS), np.float32)
        words, ends = word_hashes(*string_buffers(pa.array([b.text for b in some], pa.large_string())), lower=True)
        n = np.diff(ends)
        cell = np.repeat(np.arange(len(some)), n) * WORD_SIZE + (words % np.uint64(WORD_SIZE)).astype(np.int64)
        counts = np.bincount(cell, minlength=len(some) * WORD_SIZE).reshape(len(some), WORD_SIZE)
        x[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = counts / np.maximum(n, 1)[:, None]
        for i, b in enumerate(some):
            x[i, :PATH_SIZE] = self._path(b.path)
            x[i, -NUMBERS:] = np.log1p(len(b.text)) / 5, b.linked / len(b.text), i / len(some), 1
        return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Two LSTMs, one reading the page from each end, and a logistic output for every block."""

    def __init__(self, seed: int = 3):
        self.names: set[str] = set()  # seen in training
        rng = np.random.default_rng(seed)
        shape = (INPUTS + HIDDEN, 4 * HIDDEN)
        self.weights = [
            rng.standard_normal(shape) * 0.1, np.zeros(4 * HIDDEN), rng.standard_normal(shape) * 0.1,
            np.zeros(4 * HIDDEN), rng.standard_normal(2 * HIDDEN) * 0.1, np.zeros(1),
        ]

    @staticmethod
    def _read(x: np.ndarray, mask: np.ndarray, w: np.ndarray, b: np.ndarray, keep: list | None) -> np.ndarray:
        """Hidden states ``[page, block, unit]`` of one direction; steps outside a page leave the state alone."""
        h, c = np.zeros((len(x), HIDDEN)), np.zeros((len(x), HIDDEN))
        out = np.zeros((*x.shape[:2], HIDDEN))
        for t in range(x.shape[1]):
            joined, m = np.concatenate([x[:, t], h], axis=1), mask[:, t, None]
            z = joined @ w + b
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            new = f * c + i * g
            squashed = np.tanh(new)
            if keep is not None:
                keep.append((joined, i, f, o, g, c, squashed, m))
            c, h = np.where(m, new, c), np.where(m, o * squashed, h)
            out[:, t] = h
        return out

    def chances(self, x: np.ndarray, mask: np.ndarray, keep: tuple[list, list] | None = None) -> tuple:
        """The chance of every block to be main text, and the hidden states."""
        wf, bf, wb, bb, v, b = self.weights
        ahead = self._read(x, mask, wf, bf, keep and keep[0])
        back = self._read(x[:, ::-1], mask[:, ::-1], wb, bb, keep and keep[1])[:, ::-1]
        states = np.concatenate([ahead, back], axis=2)
        return _sigmoid(states @ v + b), states

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all blocks, by back-propagation through time."""
        keep: tuple[list, list] = ([], [])
        p, states = self.chances(x, mask, keep)
        error = (p - labels) * mask / mask.sum()
        to_states = error[..., None] * self.weights[4]
        out = []
        for side, kept in enumerate(keep):
            w = self.weights[2 * side]
            gw, gb, dh, dc = np.zeros_like(w), np.zeros(4 * HIDDEN), 0.0, 0.0
            given = to_states[..., :HIDDEN] if side == 0 else to_states[:, ::-1, HIDDEN:]
            for t in range(x.shape[1] - 1, -1, -1):
                joined, i, f, o, g, c, squashed, m = kept[t]
                dh = dh + given[:, t]
                through, cell = dh * m, dc * m if t < x.shape[1] - 1 else 0.0
                dnew = through * o * (1 - squashed**2) + cell
                dz = np.concatenate(
                    [dnew * g * i * (1 - i), dnew * c * f * (1 - f), through * squashed * o * (1 - o), dnew * i * (1 - g**2)],
                    axis=1,
                )
                gw += joined.T @ dz
                gb += dz.sum(0)
                dh = dh * ~m + (dz @ w.T)[:, INPUTS:]
                dc = dc * ~m + dnew * f
            out += [gw, gb]
        return [*out, np.einsum("pb,pbu->u", error, states), np.array([error.sum()])]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 200, batch: int = 48) -> None:
        """Adam over random batches of pages."""
        rng, m, v = np.random.default_rng(5), [0.0] * 6, [0.0] * 6
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(pages), batch)
            x, mask = pad([pages[i] for i in chosen])
            y = np.zeros(mask.shape)
            for row, i in enumerate(chosen):
                y[row, : len(labels[i])] = labels[i]
            for k, g in enumerate(self.gradients(x, mask, y)):
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g**2
                self.weights[k] = self.weights[k] - 0.02 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)


def pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array ``[page, block, input]`` and which of its places hold a block."""
    longest = max(map(len, pages))
    x, mask = np.zeros((len(pages), longest, INPUTS), np.float32), np.zeros((len(pages), longest), bool)
    for i, page in enumerate(pages):
        x[i, : len(page)], mask[i, : len(page)] = page, True
    return x, mask


def known_label(path: tuple[tuple[str, ...], ...]) -> bool | None:
    """Whether names that authors give their elements mark a block as main text; None if they don't tell."""
    names = telling_names(path)
    if names & set(OTHER_NAMES):
        return False
    return True if names & ARTICLE_NAMES else None


def _restyled(page: list[Block], rng: np.random.Generator, hidden: bool) -> list[Block]:
    """The page as another site might build it: containers renamed, and comments, notices and headings of other parts put in.

    ``hidden`` leaves out all telling names and builds the page of plain
    elements or table cells, so that only texts, links and neighbours tell.
    """
    content, other = rng.choice(CONTENT_NAMES[:6]), rng.choice(OTHER_NAMES, 4)
    plain = ((("div",),), (("table",), ("tr",), ("td",)), (("section",),))[int(rng.integers(3))]

    def renamed(name: str) -> str:
        if name in CONTENT_NAMES:
            return str(content)
        return str(other[zlib.crc32(name.encode()) % 4]) if name in OTHER_NAMES else name

    out = []
    for i, b in enumerate(page):
        if hidden:
            last = b.path[-1][0] if b.path else "div"
            out.append(Block((*plain, (last,)) if last in _TEXT_ELEMENTS else plain, b.text, b.linked))
            continue
        names = tuple(tuple(renamed(n) for n in own) for own in b.path)
        out.append(Block(names, b.text, b.linked))
        if rng.random() < 0.1:
            quoted = page[int(rng.integers(len(page)))]
            around, inside = names[: int(rng.choice([2, len(names)]))], ((), (("h2",),), (("p",),))[int(rng.integers(3))]
            out.append(Block((*around, ("div", str(rng.choice(OTHER_NAMES))), *inside), quoted.text, quoted.linked))
    return out


def train(pages: list[str]) -> BlockLabeller:
    """Train on pages whose element names tell what is main text: as they are, restyled, and without those names."""
    rng, inputs, model = np.random.default_rng(1), Inputs(), BlockLabeller()
    x, y = [], []
    for page in pages:
        plain = blocks(page)
        known = [bool(known_label(b.path)) for b in plain]
        if not any(known):
            continue
        restyled = _restyled(plain, rng, hidden=False)
        versions = [(plain, known), (restyled, [bool(known_label(b.path)) for b in restyled]), (_restyled(plain, rng, hidden=True), known)]
        for version, labels in versions:
            model.names.update(*(telling_names(b.path) for b in version))
            rows = inputs.page(version)
            for at in range(0, len(rows), TRAIN_BLOCKS):
                x.append(rows[at : at + TRAIN_BLOCKS])
                y.append(np.array(labels[at : at + TRAIN_BLOCKS], float))
    if x:
        model.fit(x, y)
    return model


def train_from_table(table: DataFrame, id_col: str = "page_id", html_col: str = "html") -> BlockLabeller:
    """Train on a bounded sample (``TRAIN_PAGES``)."""
    ids = table.where(F.octet_length(html_col) <= TRAIN_PAGE_BYTES).select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(TRAIN_PAGES)
    rows = table.select(id_col, html_col).join(F.broadcast(ids.distinct()), id_col).toArrow()
    return train([page for page in rows.sort_by(id_col)[html_col].to_pylist() if page])


def _batches(sizes: list[int]) -> Iterator[list[int]]:
    """Pages of similar length, at most 64 and ``BATCH_BLOCKS`` blocks with padding; a longer page is alone."""
    some: list[int] = []
    for i in sorted((i for i, n in enumerate(sizes) if n), key=sizes.__getitem__):
        if some and (len(some) == 64 or (len(some) + 1) * sizes[i] > BATCH_BLOCKS):
            yield some
            some = []
        some.append(i)
    if some:
        yield some


def extract_text(
    table: DataFrame, model: BlockLabeller, id_col: str = "page_id", html_col: str = "html", keep: str = "url"
) -> DataFrame:
    """``page_id``, the column ``keep`` and ``text``: the blocks taken for main text, joined by one space.

    A null or empty page has an empty text, and so has a page without any main
    text.  Repeated rows and null ids are kept; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = Inputs(model.names)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                pages = [blocks(page) for page in part["html"].to_pylist()]
                texts = [""] * len(pages)
                for some in _batches([len(page) for page in pages]):
                    x, mask = pad([inputs.page(pages[i]) for i in some])
                    for i, chance in zip(some, model.chances(x, mask)[0]):
                        texts[i] = " ".join(b.text for b, p in zip(pages[i], chance) if p >= 0.5)
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part[keep], pa.array(texts, pa.string())], ["page_id", keep, "text"]
                )

    pages = table.select(
        F.col(id_col).cast("bigint").alias("page_id"), F.col(keep).cast("string").alias(keep),
        F.coalesce(html_col, F.lit("")).alias("html"),
    )
    return pages.mapInArrow(run, f"page_id bigint, {keep} string, text string")
