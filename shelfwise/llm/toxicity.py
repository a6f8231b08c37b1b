"""Toxicity scores of whole documents.

A bidirectional recurrent network with attention pooling reads overlapping windows of words.
Its inputs are what the labelled documents tell of each word and of the character
sequences in it, so that unseen forms of a known stem count too. A logistic layer turns the
logits of all windows into the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.recurrent import RecurrentClassifier, sigmoid
from shelfwise.llm.tokens import Words, letter_words, map_texts, mix, text_blocks

WINDOW, STRIDE, GRAM = 64, 56, 5
_BUCKETS = 1 << 18
#: A word or sequence counts as if it had also been seen in this many documents of the usual mixture.
_PRIOR = 2.0


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the character sequence that starts at each character, and where each word's begin.

    Sequences end with their word; those at its start are told apart from the others.
    """
    at = words.position()
    left = np.repeat(words.length, words.length) - at
    total = (at == 0).astype(np.uint64)
    n = len(at)
    for k in range(min(GRAM, n)):
        total[: n - k] += np.where(left[: n - k] > k, (words.chars[k:].astype(np.uint64) + np.uint64(1)) << np.uint64(12 * k), 0).astype(np.uint64)
    return (mix(total) % np.uint64(_BUCKETS)).astype(np.int64), words.offset


@dataclass
class Evidence:
    """In how many toxic and clean documents each bucket of words or sequences occurs."""

    toxic: np.ndarray
    clean: np.ndarray
    rate: float

    @classmethod
    def none(cls, rate: float) -> Evidence:
        return cls(np.zeros(_BUCKETS, np.float32), np.zeros(_BUCKETS, np.float32), min(max(rate, 0.01), 0.99))

    def add(self, buckets: np.ndarray, docs: np.ndarray, labels: np.ndarray) -> None:
        once = np.unique(docs * _BUCKETS + buckets)
        bad = labels[once // _BUCKETS] == 1
        self.toxic += np.bincount(once[bad] % _BUCKETS, minlength=_BUCKETS)
        self.clean += np.bincount(once[~bad] % _BUCKETS, minlength=_BUCKETS)

    def weigh(self, buckets: np.ndarray, own: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds by bucket and how often it was seen. ``own``: labels of the documents that hold the
        buckets if those were counted; a document is then no evidence of itself."""
        bad, good = self.toxic[buckets], self.clean[buckets]
        if own is not None:
            bad, good = bad - own, good - (1 - own)
        odds = np.log((bad + _PRIOR * self.rate) / (good + _PRIOR * (1 - self.rate))) - np.log(self.rate / (1 - self.rate))
        return odds.astype(np.float32), np.log1p(bad + good).astype(np.float32)


def _windows(vectors: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows of each document's word vectors, their masks and documents."""
    per_doc = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    docs = np.repeat(np.arange(len(counts)), per_doc)
    first = (np.arange(len(docs)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)) * STRIDE
    at = first[:, None] + np.arange(WINDOW)
    mask = at < counts[docs][:, None]
    rows = np.where(mask, at + (np.cumsum(counts) - counts)[docs][:, None], 0)
    return vectors[rows] * mask[..., None], mask.astype(np.float32), docs


def _summary(logits: np.ndarray, docs: np.ndarray, n: int) -> np.ndarray:
    """By document: the largest and the mean logit of its windows, and the log of their number."""
    counts = np.bincount(docs, minlength=n)
    top = np.full(n, -10.0)
    np.maximum.at(top, docs, logits)
    mean = np.bincount(docs, logits, n) / np.maximum(counts, 1)
    return np.stack([top, mean, np.log1p(counts), np.ones(n)], axis=1)


@dataclass
class ToxicityModel:
    words: Evidence
    grams: Evidence
    network: RecurrentClassifier
    layer: np.ndarray

    @staticmethod
    def inputs(words: Words, by_word: Evidence, by_gram: Evidence, labels: np.ndarray | None = None) -> np.ndarray:
        if not len(words.start):
            return np.zeros((1, 4), np.float32)
        grams, begin = _grams(words)
        own = None if labels is None else labels[words.doc].astype(np.float32)
        odds, seen = by_word.weigh((words.hash() % np.uint64(_BUCKETS)).astype(np.int64), own)
        inner, _ = by_gram.weigh(grams, None if own is None else np.repeat(own, words.length))
        return np.stack([odds, seen / 4, np.maximum.reduceat(inner, begin), np.add.reduceat(inner, begin) / words.length], axis=1)

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray) -> ToxicityModel:
        """Both passes over the texts, for evidence and for windows, hold one block of them at a time."""
        by_word, by_gram = (Evidence.none(float(labels.mean())) for _ in range(2))
        for block in text_blocks(texts):
            words = letter_words(texts[block])
            by_word.add((words.hash() % np.uint64(_BUCKETS)).astype(np.int64), words.doc, labels[block])
            by_gram.add(_grams(words)[0], np.repeat(words.doc, words.length), labels[block])
        parts = []
        for block in text_blocks(texts):
            words = letter_words(texts[block])
            inputs, mask, docs = _windows(cls.inputs(words, by_word, by_gram, labels[block]), words.per_doc)
            parts.append((inputs, mask, docs + block.start))
        inputs, mask, docs = (np.concatenate(x) for x in zip(*parts, strict=True))
        del parts
        network = RecurrentClassifier(inputs.shape[2])
        layer = np.zeros(4)
        if len(docs):
            network.fit(inputs, mask, labels[docs].astype(np.float32))
            facts = _summary(network.logits(inputs, mask), docs, len(texts))
            for _ in range(25):  # Newton's method with a small penalty
                p = sigmoid(facts @ layer)
                slope = facts.T @ (p - labels) + 0.1 * layer
                layer = layer - np.linalg.solve((facts * (p * (1 - p))[:, None]).T @ facts + 0.1 * np.eye(4), slope)
        return cls(by_word, by_gram, network, layer)

    def scores(self, texts: list[str]) -> np.ndarray:
        words = letter_words(texts)
        vectors, counts = self.inputs(words, self.words, self.grams), words.per_doc
        inputs, mask, docs = _windows(vectors, counts)
        facts = _summary(self.network.logits(inputs, mask), docs, len(texts))
        return np.where(counts > 0, sigmoid(facts @ self.layer), 0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_rows: int = 6000, max_chars: int = 20_000) -> ToxicityModel:
    """Train on about ``max_rows`` labelled documents, drawn evenly by a hash of the id, of up to ``max_chars`` each.

    ``labels`` has a document's id and 0 or 1. The bounds keep what reaches the driver under 120 million
    characters, and the drawn labels are few enough to broadcast. NULL labels, ids and texts are left out. With only one class
    (or no rows) every score is 0.
    """
    known = labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{label}`").cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("id").isNotNull())
    rate = min(1.0, max_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003 < rate)
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text")).where(F.length("text") <= max_chars)
    drawn = rows.join(F.broadcast(known), "id").select("text", "label").toPandas()
    labels = drawn["label"].to_numpy(np.int64)
    if len(set(labels.tolist())) < 2:
        none = Evidence.none(0.5)
        return ToxicityModel(none, none, RecurrentClassifier(4), np.array([0, 0, 0, -50.0]))
    return ToxicityModel.fit(drawn["text"].tolist(), labels)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every document, from all windows of its whole text.

    Texts without letters (NULL and empty ones too) score 0. An input column named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, "toxicity double", lambda: lambda texts: [shared.value.scores(texts)])
