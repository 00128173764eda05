"""The main text of web pages, found by labelling their blocks in context.

A page is read as a sequence of text blocks. Each block is a vector of the elements
around it, with their classes and ids, and of its words, all hashed, and a bidirectional
LSTM reads the whole sequence before it decides which blocks belong to the article. It
learns from made-up pages (``sample_pages``), so it needs no labelled ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm.block_labels import SequenceLabeller
from parcelwatch.llm.sample_pages import PageMaker

#: Made-up pages that the labeller learns from, and how often it sees them.
TRAINING_PAGES, EPOCHS = 2500, 6
PATH_SIZE, WORD_SIZE = 960, 64
#: Blocks labelled at a time, padding included.
STEPS = 2**13

INLINE = frozenset("a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Formulas and drawings, whose text belongs to the line that they stand in.
INLINE |= frozenset("math semantics mrow mi mn mo ms mtext msup msub msubsup mfrac msqrt mroot mstyle mfenced munder mover munderover svg g path text tspan desc metadata annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text no reader sees, or that belong to forms.
HIDDEN = frozenset("script style template iframe select textarea annotation annotation-xml desc metadata".split())
#: Elements that end an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "option": {"option"}}
_NAME = re.compile(r"[a-z]+")


class Blocks(HTMLParser):
    """Collects the text blocks of a page: (path of elements and their names, text, characters in links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.path: list[tuple[str, tuple[str, ...]]] = []
        self.found: list[tuple[tuple, str, int]] = []
        self.text: list[str] = []
        self.at: tuple = ()
        self.hidden = self.links = self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((self.at, text, self.linked))
        self.text, self.linked = [], 0

    def leave(self, position: int) -> None:
        for tag, _ in self.path[position:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.path[position:]

    def known(self, tag: str) -> str:
        """The title of a drawing describes it and is not shown, unlike what its name says elsewhere."""
        return "desc" if tag == "title" and any(x == "svg" for x, _ in self.path) else tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        tag = self.known(tag)
        if tag not in INLINE:
            self.flush()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in CLOSES:
            for position in range(len(self.path) - 1, -1, -1):
                above = self.path[position][0]
                if above in CLOSES[tag]:
                    self.leave(position)
                    break
                if above not in INLINE and above != "p":
                    break
        names = tuple(_NAME.findall(" ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower())) if attrs else ()
        self.path.append((tag, names))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        tag = self.known(tag)
        if tag not in INLINE:
            self.flush()
        for position in range(len(self.path) - 1, -1, -1):
            if self.path[position][0] == tag:
                self.leave(position)
                break

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if not self.text:
            self.at = tuple(x for x in self.path if x[1] or x[0] not in INLINE)
        self.text.append(data)
        if self.links:
            self.linked += len(data)


def blocks(html: str) -> list[tuple[tuple, str, int]]:
    """The text blocks of a page in order; white space within a block is one space."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.found


@lru_cache(maxsize=10_000)
def _path_vector(path: tuple) -> np.ndarray:
    """Hashed elements and names of a path; the two innermost elements and the innermost names count once more as such."""
    vector = np.zeros(PATH_SIZE, np.float32)
    tokens = [x for tag, names in path for x in (tag, *(f".{n}" for n in names))] + [f"{i}>{tag}" for i, (tag, _) in enumerate(reversed(path[-2:]))]
    tokens += [f"0.{n}" for n in next((names for _, names in reversed(path) if names), ())]
    for token in set(tokens):
        code = crc32(token.encode())
        vector[code % PATH_SIZE] += 1 if code & 2**20 else -1
    return vector


@lru_cache(maxsize=200_000)
def _word_place(word: str) -> int:
    return crc32(word.encode()) % WORD_SIZE


def _vectors(page: list[tuple[tuple, str, int]]) -> np.ndarray:
    """A row for each block: its path, its words, its length and the share of it in links."""
    out = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 3), np.float32)
    for row, (path, text, linked) in zip(out, page):
        words = text.lower().split()
        row[:PATH_SIZE] = _path_vector(path)
        counts = np.bincount([_word_place(w) for w in words], minlength=WORD_SIZE)
        row[PATH_SIZE:-3] = counts / np.sqrt((counts**2).sum())
        row[-3:] = np.log1p(len(words)) / 3, linked / len(text), text[-1] in ".!?"
    return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x = np.zeros((len(pages), steps, pages[0].shape[1]), np.float32)
    for to, page in zip(x, pages):
        to[: len(page)] = page
    return x, np.arange(steps) < np.array([len(p) for p in pages])[:, None]


def train_labeller(pages: int = TRAINING_PAGES, seed: int = 1) -> SequenceLabeller:
    """A labeller that has learned from ``pages`` made-up pages."""
    maker = PageMaker(seed)
    made = [maker.page() for _ in range(pages)]
    samples = [(_vectors(found), np.array(labels, np.float32)) for html, labels in made if len(found := blocks(html)) == len(labels)]
    samples.sort(key=lambda s: len(s[1]))
    batches = []
    for start in range(0, len(samples), 32):
        part = samples[start : start + 32]
        x, mask = _padded([s[0] for s in part])
        batches.append((x, mask, _padded([s[1][:, None] for s in part])[0][:, :, 0]))
    np.random.default_rng(seed).shuffle(order := np.arange(len(batches)))
    return SequenceLabeller(PATH_SIZE + WORD_SIZE + 3, seed=seed).fit([batches[i] for i in order], EPOCHS)


def main_texts(pages: list[str], labeller: SequenceLabeller) -> list[str]:
    """The main text of each page: its article's blocks, with an empty line between them."""
    found = [blocks(x) for x in pages]
    out = [""] * len(pages)
    # pages of like length are labelled together, which keeps the padding small
    order = sorted((i for i, x in enumerate(found) if x), key=lambda i: len(found[i]))
    while order:
        group = [order.pop()]
        while order and (len(group) + 1) * len(found[group[0]]) <= STEPS and 2 * len(found[order[-1]]) > len(found[group[0]]):
            group.append(order.pop())
        if len(found[group[0]]) > STEPS:
            page = found[group[0]]
            likely = [labeller.predict_long(lambda a, b: _vectors(page[a:b]), len(page), STEPS)]
        else:
            likely = labeller.predict(*_padded([_vectors(found[i]) for i in group]))
        for i, row in zip(group, likely):
            out[i] = "\n\n".join(text for (_, text, _), p in zip(found[i], row) if p > 0.5)
    return out


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the article of ``html`` as ``text``, "" if there is none or html is null.

    Every row is extracted on its own, from its whole html; pages of very many blocks are labelled in parts. A column named text is replaced, others pass through.
    """
    labeller = pages.sparkSession.sparkContext.broadcast(train_labeller())
    plain = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                texts = main_texts([x or "" for x in rows["html"].to_pylist()], labeller.value)
                columns = {name: rows[name] for name in rows.schema.names if name != "html"}
                yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string())})

    return plain.mapInArrow(run, plain.drop("html").withColumn("text", F.lit("")).schema)


def main_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
