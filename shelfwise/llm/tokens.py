"""Vectorised word and n-gram hashing of text batches, for use inside Spark tasks.

A batch is one flat array of characters plus the documents' lengths. Words are runs of
characters that a mask marks; their 64-bit hashes depend only on their characters, so the
same word has the same hash in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from ctypes import CDLL
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_BLOCK = 4096
#: Texts are put together until they hold so many characters; a longer text is a batch of its own.
BATCH_CHARS = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _multipliers() -> np.ndarray:
    return mix(np.arange(1, _BLOCK + 1, dtype=np.uint64)) | np.uint64(1)


class Words:
    """Words of a batch: ``doc``, ``length`` and ``hash`` by word, ``chars`` of all words in a row."""

    def __init__(self, chars: np.ndarray, inside: np.ndarray, doc_lengths: np.ndarray):
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
        ends = np.cumsum(doc_lengths)
        # a word never reaches over the end of its document
        cuts = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(chars))]
        cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]]) if len(cuts) else cuts
        if len(cuts):
            edges = np.sort(np.concatenate([edges, cuts, cuts]))
        self.start = edges[0::2]
        self.length = edges[1::2] - self.start
        self.doc = np.searchsorted(ends, self.start, side="right")
        self.chars = chars[inside]
        self.offset = np.cumsum(self.length) - self.length
        self.docs = len(doc_lengths)

    @property
    def per_doc(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.docs)

    def position(self) -> np.ndarray:
        """Of each character within its word."""
        return np.arange(len(self.chars)) - np.repeat(self.offset, self.length)

    def hash(self) -> np.ndarray:
        if not len(self.start):
            return np.zeros(0, np.uint64)
        at = self.position()
        factor = _multipliers()[at % _BLOCK]
        if self.length.max() > _BLOCK:
            factor = factor * (mix(at // _BLOCK + 1) | np.uint64(1))
        sums = np.add.reduceat((self.chars.astype(np.uint64) + np.uint64(1)) * factor, self.offset)
        return mix(sums + self.length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_words(texts: list[str]) -> Words:
    """Words of letters (of any script) in lower case."""
    lowered = [t.lower() for t in texts]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    return Words(chars, _letters()[chars], np.fromiter(map(len, lowered), np.int64, len(lowered)))


def spaced_words(texts: list[str]) -> Words:
    """Words between ASCII white space, with A-Z in lower case; characters are UTF-8 bytes."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    chars = np.frombuffer(b"".join(raw), np.uint8)
    chars = np.where((chars >= 65) & (chars <= 90), chars | np.uint8(32), chars)
    inside = ~((chars == 32) | ((chars >= 9) & (chars <= 13)))
    return Words(chars, inside, np.fromiter(map(len, raw), np.int64, len(raw)))


def text_blocks(texts: list[str]) -> Iterator[slice]:
    """Parts of a list of texts that hold up to BATCH_CHARS characters (or one text) each."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > BATCH_CHARS:
            yield slice(start, i)
            start, total = i, 0
        total += len(text)
    if texts:
        yield slice(start, len(texts))


def give_back() -> None:
    """Return freed memory to the system: workers that wait for their next task would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Record batches with the texts of ``column`` (NULL: empty), in pieces of bounded size."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            base = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, base + BATCH_CHARS, side="right")))
            part = batch.slice(start, end - start)
            yield part, [t or "" for t in part.column(column).to_pylist()]
            start = end
    batch = part = None
    give_back()


_held: dict = {}
_asked: set = set()


def held(key: tuple, make: Callable[[], object]) -> object:
    """An object that a worker process keeps for later tasks, until one begins that doesn't ask for it."""
    _asked.add(key)
    if key not in _held:
        _held[key] = make()
    return _held[key]


def let_go() -> None:
    """Free what earlier tasks of this worker hold, for a task that needs none of it."""
    _held.clear()
    give_back()


def _begun(prepare: Callable[[], Callable]) -> Callable:
    """What ``prepare`` makes, after letting go of everything held that it didn't ask for.

    A function of this module, so that all tasks of a worker share its objects.
    """
    _asked.clear()
    make = prepare()
    for other in _held.keys() - _asked:
        del _held[other]
    return make


def map_texts(docs: DataFrame, text: str, results: str, prepare: Callable[[], Callable[[list[str]], list]],
              keep: Sequence[str] | None = None) -> DataFrame:
    """Add columns that a vectorised function makes from the texts.

    ``results`` declares them ("name type, ..."); ``prepare`` runs once in each task and returns the
    function from a list of texts to one array for each result; what it gets from ``held`` stays for later tasks. An input column that has the name of a
    result is replaced. ``keep`` names the input columns to return (all by default).
    """
    added = T.StructType.fromDDL(results)
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names and (keep is None or f.name in keep)]
    rows = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col(f"`{text}`").alias("__text"))
    types = to_arrow_schema(added).types

    def run(batches):
        make = _begun(prepare)
        for part, texts in text_batches(batches, "__text"):
            made = [a if isinstance(a, pa.Array) else pa.array(a, t) for a, t in zip(make(texts), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], [*part.schema.names[:-1], *added.names])

    return rows.mapInArrow(run, T.StructType([*kept, *added]))
