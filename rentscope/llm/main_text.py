"""Main text of web pages: a recurrent network labels every block of a page.

A page is the sequence of its text blocks. Each block is a vector of its tag
path, its hashed words and a few measures; a bidirectional LSTM reads the
sequence from both ends, so a block is judged with the whole page around it.

The network is trained on a bounded sample of the pages themselves. Pages that
mark their article and their menus, footers and the like give labelled blocks.
Since other sites name these parts otherwise, the same texts are also laid out
anew under other usual names.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.html_blocks import Block, blocks_of
from rentscope.llm.words import SPACED, Texts, split_words

# Pages to learn from, and layouts made of their texts.
TRAINING_PAGES = 200
MADE_LAYOUTS = 1200
EPOCHS = 12

PATH_SLOTS = 4096
WORD_SLOTS = 1024
VECTOR = 16
MEASURES = 5
HIDDEN = 16

# Blocks, padding included, and characters of pages that a task works on at once; a
# longer page is worked on alone.
GROUP_BLOCKS = 1 << 15
GROUP_CHARS = 1 << 23

# Usual names of an article's element, and of parts around or inside it that
# are not its text.
ARTICLE_NAMES = [
    "article", "main", "main article", "div .content", "div .post .body", "div .entry .content",
    "div .article .body", "section .story", "div .main .content", "div .post", "article div .text",
    "div .page .content article", "main div .article", "div", "div", "div", "div", "div div", "section", "div .text",
]
OTHER_NAMES = [
    "nav", "nav ul", "header nav", "header", "div .menu", "ul .menu", "div .navigation", "div .nav .bar",
    "div .breadcrumb", "footer", "div .footer", "div .site .footer", "aside", "div .sidebar", "div .side .bar",
    "div .widget", "div .related", "div .ad", "div .ads", "div .advert", "div .advertisement", "div .sponsored",
    "div .promo", "div .banner", "div .cookie .notice", "div .cookie .banner", "div .consent", "div .notice",
    "div .popup", "div .modal", "form", "form .search", "div .newsletter form", "div .subscribe", "div .login",
    "div .share", "div .social", "section .comments", "div .comments", "div .comment", "div .comment .list",
    "ol .comments", "article .comment", "div .reader .comments", "div .disqus", "div .copyright", "div .toolbar",
    "div .replies", "div .responses", "div .cta", "div .pagination", "div .recommended",
]
INNER_NAMES = ["h1", "h2", "p", "p", "p", "p", "li", "blockquote", "div", "header h1", "td", "pre", "figcaption"]
FRAMES = ["html body", "html body div .page", "html body div .wrapper", "html body div .container div .row", "body"]

# Words that sites join to a part's name on an element around the whole page, as in "has-sidebar".
JOINING_WORDS = [".has", ".with", ".open", ".no", ".layout", ".single", ".page", ".left", ".sticky"]

ARTICLE_TAGS = {"article", "main"}
OTHER_WORDS = {
    word for name in OTHER_NAMES for word in name.split() if word not in {"div", "ul", "ol", "section", "article", "header"}
} - {".bar", ".site", ".side", ".list", ".reader"}


def known_label(block: Block) -> float | None:
    """1 for text that a page marks as its article's, 0 for marked other parts, None if it marks neither.

    The innermost element that marks anything decides, so what a wrapper is
    called says nothing about an article inside it.
    """
    for element in reversed(block.path):
        if OTHER_WORDS & set(element):
            return 0.0
        if element[0] in ARTICLE_TAGS:
            return 1.0
    return None


def elements(names: str) -> list[tuple[str, ...]]:
    """Elements of a path written as in ``FRAMES``."""
    out: list[tuple[str, ...]] = []
    for name in names.split():
        if name.startswith("."):
            out[-1] += (name,)
        else:
            out.append((name,))
    return out


def made_layout(prose: list[str], rest: list[str], random: np.random.Generator) -> list[tuple[Block, float]]:
    """A page laid out anew: an article with other parts before, inside and after it.

    ``prose`` are texts of articles and ``rest`` those of other parts, which
    also get some prose, as comments and teasers have. Elements around the
    page may be called after any part.
    """

    def pick(options: list) -> str:
        return options[random.integers(len(options))]

    def unknown(element: tuple[str, ...]) -> tuple[str, ...]:
        """The element, at times with a word that means nothing."""
        return (*element, f".{random.integers(1 << 40):x}") if random.random() < 0.25 else element

    def wrapper(element: tuple[str, ...]) -> tuple[str, ...]:
        if random.random() < 0.5:
            return element
        named = [word for word in pick(OTHER_NAMES).split() if word.startswith(".")] or [".nav"]
        return (*element, pick(JOINING_WORDS), *named)

    frame = [wrapper(element) for element in elements(pick(FRAMES))]
    article = [unknown(element) for element in elements(pick(ARTICLE_NAMES))]

    def other(above: list[tuple[str, ...]]) -> list[tuple[Block, float]]:
        name = elements(pick(OTHER_NAMES))
        linked = float(random.random() < 0.4)
        inner = [unknown(element) for element in elements(pick(["p", "li", "div", "", "ul li", "h2", "div p"]))]
        texts = prose if random.random() < 0.3 else rest
        return [(Block((*above, *name, *inner), pick(texts), linked), 0.0) for _ in range(random.integers(1, 6))]

    page = []
    for _ in range(random.integers(0, 4)):
        page += other(frame)
    usual = [unknown(element) for element in elements(pick(INNER_NAMES))]
    for _ in range(random.integers(1, 12)):
        inner = usual if random.random() < 0.6 else [unknown(element) for element in elements(pick(INNER_NAMES))]
        page.append((Block((*frame, *article, *inner), pick(prose), 0.0), 1.0))
        if random.random() < 0.15:
            page += other([*frame, *article])
    for _ in range(random.integers(0, 5)):
        page += other(frame)
    return page


def wide_elements(blocks: list[Block]) -> list[int]:
    """For each block, how many elements around its own hold more than half of the page's text.

    Elements with equal paths count as one, so a block's own element, of which
    a page may have many, is never wide.
    """
    sizes = Counter()
    for block in blocks:
        sizes[block.path] += len(block.text)
    below = Counter()
    for path, size in sizes.items():
        for depth in range(1, len(path)):
            below[path[:depth]] += size
    half = sum(sizes.values()) / 2
    wide = {path: sum(below[path[:depth]] > half for depth in range(1, len(path))) for path in sizes}
    return [wide[block.path] for block in blocks]


@lru_cache(maxsize=1 << 16)
def path_slots(path: tuple[tuple[str, ...], ...], wide: int) -> list[int]:
    """Slots of the path's names and of neighbouring names.

    The first ``wide`` elements hold most of the page. Their names have slots
    of their own, since there they mean something else.
    """
    names = [f"{'wide ' * (depth < wide)}{word}" for depth, element in enumerate(path) for word in element]
    pairs = [f"{a}>{b}" for a, b in zip(names, names[1:])]
    return [zlib.crc32(name.encode()) % PATH_SLOTS for name in (*names, *pairs)] or [0]


class BlockReader:
    """The network: vectors for names and words, an LSTM for each direction, and a logistic output."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        inputs = 2 * VECTOR + MEASURES

        def matrix(*shape: int) -> np.ndarray:
            return random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        self.weights = {
            "path": matrix(PATH_SLOTS, VECTOR) * 16,
            "word": matrix(WORD_SLOTS, VECTOR) * 8,
            "ahead": matrix(inputs + HIDDEN + 1, 4 * HIDDEN),
            "back": matrix(inputs + HIDDEN + 1, 4 * HIDDEN),
            "out": matrix(2 * HIDDEN + inputs + 1, 1),
        }

    def inputs(self, pages: list[list[Block]]) -> dict[str, np.ndarray]:
        """Slots and measures of the pages' blocks; ragged slots are flat, with each block's number of them."""
        paths = [path_slots(block.path, wide) for page in pages for block, wide in zip(page, wide_elements(page))]
        blocks = [block for page in pages for block in page]
        encoded = [block.text.encode() for block in blocks]
        offsets = np.concatenate(([0], np.cumsum([len(one) for one in encoded]))).astype(np.int64)
        words = split_words(Texts(0, np.frombuffer(b"".join(encoded), np.uint8), offsets), SPACED)
        counts = np.diff(words.bounds)
        measures = np.array(
            [
                (1.0, np.log1p(len(block.text)) / 5, np.log1p(count) / 4, block.linked, block.text[-1] in ".!?")
                for block, count in zip(blocks, counts)
            ],
            dtype=np.float32,
        )
        return {
            "path": np.fromiter(chain.from_iterable(paths), dtype=np.int64),
            "path_sizes": np.array([len(path) for path in paths]),
            "word": (words.hashes % np.uint64(WORD_SLOTS)).astype(np.int64),
            "word_sizes": counts,
            "measures": measures,
        }

    def vectors(self, data: dict[str, np.ndarray]) -> np.ndarray:
        parts = []
        for name in ("path", "word"):
            sizes = data[f"{name}_sizes"]
            ends = np.cumsum(sizes)
            sums = []
            # A few blocks at a time, since every slot becomes a vector.
            for first in range(0, len(sizes), 4096):
                starts = (ends - sizes)[first : first + 4096]
                slots = data[name][starts[0] : ends[first : first + 4096][-1]]
                sums.append(np.add.reduceat(self.weights[name][slots], starts - starts[0], axis=0))
            parts.append(np.concatenate(sums) / np.sqrt(sizes)[:, None])
        return np.hstack([*parts, data["measures"]]).astype(np.float32)

    @staticmethod
    def places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For blocks in page order: page, step from the front and step from the back."""
        page = np.repeat(np.arange(len(lengths)), lengths)
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return page, step, np.repeat(lengths, lengths) - 1 - step

    def run(self, vectors: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, dict]:
        """Chance of each block to be main text, and what training needs."""
        page, front, back = self.places(lengths)
        kept, outputs = {}, []
        for name, step in (("ahead", front), ("back", back)):
            grid = np.zeros((lengths.max(), len(lengths), vectors.shape[1]), dtype=np.float32)
            grid[step, page] = vectors
            states, trace = lstm(grid, self.weights[name])
            kept[name] = (step, trace)
            outputs.append(states[step, page])
        top = np.hstack([*outputs, vectors, np.ones((len(vectors), 1), np.float32)])
        kept["top"] = top
        return 1 / (1 + np.exp(-np.clip(top @ self.weights["out"], -30, 30)))[:, 0], kept

    def gradients(
        self, data: dict[str, np.ndarray], lengths: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over the blocks where ``counts`` is 1."""
        vectors = self.vectors(data)
        chance, kept = self.run(vectors, lengths)
        error = ((chance - labels) * counts / max(counts.sum(), 1))[:, None].astype(np.float32)
        page, _, _ = self.places(lengths)
        found = {"out": kept["top"].T @ error}
        below = error @ self.weights["out"].T
        to_vectors = below[:, 2 * HIDDEN : -1].copy()
        for number, name in enumerate(("ahead", "back")):
            step, trace = kept[name]
            grid = np.zeros((lengths.max(), len(lengths), HIDDEN), dtype=np.float32)
            grid[step, page] = below[:, number * HIDDEN : (number + 1) * HIDDEN]
            found[name], to_inputs = lstm_gradients(grid, trace, self.weights[name])
            to_vectors += to_inputs[step, page]
        for number, name in enumerate(("path", "word")):
            sizes = data[f"{name}_sizes"]
            part = to_vectors[:, number * VECTOR : (number + 1) * VECTOR] / np.sqrt(sizes)[:, None]
            used, slot = np.unique(data[name], return_inverse=True)
            cell = np.repeat(np.arange(len(sizes)), sizes) * len(used) + slot
            uses = np.bincount(cell, minlength=len(sizes) * len(used)).reshape(-1, len(used))
            found[name] = np.zeros_like(self.weights[name])
            found[name][used] = uses.astype(np.float32).T @ part.astype(np.float32)
        return found

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        lengths = np.array([len(page) for page in pages], dtype=np.int64)
        out = [np.zeros(0, dtype=bool)] * len(pages)
        # Pages of like length run together; each step then works for all of them.
        order = [int(i) for i in np.argsort(lengths, kind="stable") if lengths[i]]
        groups: list[list[int]] = []
        for i in order:
            if not groups or (len(groups[-1]) + 1) * lengths[i] > GROUP_BLOCKS:
                groups.append([])
            groups[-1].append(i)
        for group in groups:
            data = self.inputs([pages[i] for i in group])
            chance, _ = self.run(self.vectors(data), lengths[group])
            for i, part in zip(group, np.split(chance >= 0.5, np.cumsum(lengths[group])[:-1])):
                out[i] = part
        return out


def lstm(inputs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, tuple]:
    """States of an LSTM over ``inputs[step, page]``, and its trace for training."""
    steps, pages, width = inputs.shape
    hidden = weights.shape[1] // 4
    states = np.zeros((steps + 1, pages, hidden), dtype=np.float32)
    cells = np.zeros_like(states)
    gates = np.empty((steps, pages, 4 * hidden), dtype=np.float32)
    driven = inputs @ weights[:width] + weights[-1]
    for step in range(steps):
        gate = driven[step] + states[step] @ weights[width:-1]
        gate[:, : 3 * hidden] = 1 / (1 + np.exp(-np.clip(gate[:, : 3 * hidden], -30, 30)))
        gate[:, 3 * hidden :] = np.tanh(gate[:, 3 * hidden :])
        take, keep, show, new = np.split(gate, 4, axis=1)
        cells[step + 1] = keep * cells[step] + take * new
        states[step + 1] = show * np.tanh(cells[step + 1])
        gates[step] = gate
    return states[1:], (inputs, states, cells, gates)


def lstm_gradients(to_states: np.ndarray, trace: tuple, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of an LSTM's weights and inputs from those of its states."""
    inputs, states, cells, gates = trace
    steps, pages, width = inputs.shape
    hidden = weights.shape[1] // 4
    to_gates = np.empty_like(gates)
    to_state = np.zeros((pages, hidden), dtype=np.float32)
    to_cell = np.zeros_like(to_state)
    for step in range(steps - 1, -1, -1):
        take, keep, show, new = np.split(gates[step], 4, axis=1)
        bent = np.tanh(cells[step + 1])
        to_state = to_state + to_states[step]
        to_cell = to_cell + to_state * show * (1 - bent**2)
        to_gates[step] = np.hstack(
            [
                to_cell * new * take * (1 - take),
                to_cell * cells[step] * keep * (1 - keep),
                to_state * bent * show * (1 - show),
                to_cell * take * (1 - new**2),
            ]
        )
        to_cell = to_cell * keep
        to_state = to_gates[step] @ weights[width:-1].T
    flat = to_gates.reshape(-1, 4 * hidden)
    of_weights = np.vstack(
        [inputs.reshape(-1, width).T @ flat, states[:-1].reshape(-1, hidden).T @ flat, flat.sum(0)]
    )
    return of_weights, to_gates @ weights[:width].T


def train(pages: list[str], seed: int = 0) -> BlockReader:
    """Train on sample pages and on layouts made of their texts."""
    random = np.random.default_rng(seed)
    reader = BlockReader(seed)
    parsed = [found for found in map(blocks_of, pages) if found]
    if not parsed:
        return reader
    examples = [[(block, known_label(block)) for block in page] for page in parsed]
    texts = [block.text for page in parsed for block in page]
    prose, rest = ([block.text for page in examples for block, known in page if known == label] for label in (1.0, 0.0))
    examples = [page for page in examples if any(label == 1.0 for _, label in page)]
    examples += [made_layout(prose or texts, rest or texts, random) for _ in range(MADE_LAYOUTS)]
    random.shuffle(examples)
    groups = []
    for first in range(0, len(examples), 32):
        group = examples[first : first + 32]
        flat = [label for page in group for _, label in page]
        groups.append(
            (
                reader.inputs([[block for block, _ in page] for page in group]),
                np.array([len(page) for page in group]),
                np.array([label or 0.0 for label in flat]),
                np.array([label is not None for label in flat], dtype=float),
            )
        )
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in reader.weights.items()}
    turns = EPOCHS * len(groups)
    for turn in range(turns):
        rate = 0.01 * (1 - turn / turns)
        for name, slope in reader.gradients(*groups[turn % len(groups)]).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (slope - first_moment)
            second_moment += 0.01 * (slope**2 - second_moment)
            step = first_moment / (1 - 0.9 ** (turn + 1))
            reader.weights[name] -= rate * step / (np.sqrt(second_moment / (1 - 0.99 ** (turn + 1))) + 1e-6)
    return reader


def page_groups(pages: pa.Array) -> Iterator[list[str | None]]:
    """Runs of whole pages with about ``GROUP_CHARS`` characters."""
    group, size = [], 0
    for page in pages:
        group.append(page.as_py())
        size += len(group[-1] or "")
        if size > GROUP_CHARS or len(group) == 512:
            yield group
            group, size = [], 0
    if group:
        yield group


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars``: the main text's blocks in page order, one on each line.

    Null and empty pages, and pages without main text, give an empty text.
    Every page is read whole.
    """
    sample = (
        pages.where(F.length(html) > 0)
        .select(F.col(html).alias("html"), F.xxhash64(html).alias("draw"))
        .orderBy("draw")
        .limit(TRAINING_PAGES)
        .collect()
    )
    shared = pages.sparkSession.sparkContext.broadcast(train([row["html"] for row in sample]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = shared.value
        for batch in batches:
            texts = []
            for group in page_groups(batch.column(2)):
                parsed = [blocks_of(page) for page in group]
                for page, chosen in zip(parsed, reader.label(parsed)):
                    texts.append("\n".join(block.text for block, keep in zip(page, chosen) if keep))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(texts, pa.string()),
                    pa.array([len(text) for text in texts], pa.int64()),
                ],
                names=["page_id", "url", "text", "n_chars"],
            )

    kinds = [pages.schema[name].dataType.simpleString() for name in (page_id, url)]
    return pages.select(page_id, url, html).mapInArrow(
        run, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long"
    )
