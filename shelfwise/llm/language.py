"""Language identification, words first.

A word that the model knows votes with its log frequency in each language. Any other word falls back to
its character sequences, from the longest length down to single characters, and votes with those of the
first length of which the model knows any.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tokens import letter_words, map_texts, mix, text_blocks

LENGTHS = (5, 4, 3, 2, 1)
UNDETERMINED = "und"


@dataclass
class _Table:
    """Log frequencies by language of hashed words or sequences."""

    keys: np.ndarray
    logs: np.ndarray

    @classmethod
    def of(cls, counted: list[tuple[np.ndarray, np.ndarray]], least: int) -> _Table:
        """From distinct hashes and their counts in each language; those counted less than ``least`` times are left out."""
        keys, at = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
        often = np.bincount(at, np.concatenate([c for _, c in counted]), len(keys)) >= least
        row = np.cumsum(often) - 1
        logs = np.empty((int(often.sum()), len(counted)), np.float32)
        for i, (part, (_, counts)) in enumerate(zip(np.split(at, np.cumsum([len(k) for k, _ in counted])[:-1]), counted, strict=True)):
            total, kept = counts.sum() + 0.1 * (len(keys) + 1), often[part]
            logs[:, i] = np.log(0.1 / total)
            logs[row[part[kept]], i] = np.log((counts[kept] + 0.1) / total)
        return cls(keys[often], logs)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash, or -1."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)


def _sequences(chars: np.ndarray, lengths: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` characters within words, and the word of each."""
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(len(chars))
    at = np.flatnonzero(left >= n)
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total = mix(total + chars[at + k] + np.uint64(1)) if k % 3 == 2 else (total << np.uint64(21)) + chars[at + k] + np.uint64(1)
    return mix(total), np.repeat(np.arange(len(lengths)), lengths)[at]


def _counted(texts: list[str]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Distinct hashes of words (under 0) and of sequences by length, with their counts. Holds one block of texts at a time."""
    parts = {n: [] for n in (0, *LENGTHS)}
    for block in text_blocks(texts):
        words = letter_words(texts[block])
        for n, found in parts.items():
            found.append(np.unique(_sequences(words.chars, words.length, n)[0] if n else words.hash(), return_counts=True))
    out = {}
    for n, found in parts.items():
        keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        out[n] = keys, np.bincount(at, np.concatenate([c for _, c in found]), len(keys))
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    words: _Table
    sequences: dict[int, _Table]

    @classmethod
    def fit(cls, texts: list[str], languages: list[str]) -> LanguageModel:
        names = sorted(set(languages))
        if not names:
            return cls([], _Table(np.zeros(0, np.uint64), np.zeros((0, 0), np.float32)), {})
        counted = [_counted([t for t, x in zip(texts, languages, strict=True) if x == name]) for name in names]
        return cls(names, _Table.of([c[0] for c in counted], 3), {n: _Table.of([c[n] for c in counted], 2) for n in LENGTHS})

    def votes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Summed log frequencies [text, language] and the number of words in each text."""
        words, n = letter_words(texts), len(self.languages)
        votes = np.zeros((len(words.length), n), np.float32)
        row = self.words.find(words.hash())
        votes[row >= 0] = self.words.logs[row[row >= 0]]
        open_words = np.flatnonzero(row < 0)
        chars = words.chars[np.repeat(row < 0, words.length)]
        for length in LENGTHS:
            if not len(open_words):
                break
            lengths = words.length[open_words]
            hashes, of = _sequences(chars, lengths, length)
            row = self.sequences[length].find(hashes)
            of, row = of[row >= 0], row[row >= 0]
            if len(of):
                begin = np.flatnonzero(np.diff(of, prepend=-1))
                sums = np.add.reduceat(self.sequences[length].logs[row], begin)
                votes[open_words[of[begin]]] = sums / np.diff(begin, append=len(of))[:, None]
            still = np.ones(len(open_words), bool)
            still[of] = False
            chars, open_words = chars[np.repeat(still, lengths)], open_words[still]
        total = np.zeros((len(texts), n))
        if len(words.doc):
            begin = np.flatnonzero(np.diff(words.doc, prepend=-1))
            total[words.doc[begin]] = np.add.reduceat(votes, begin, dtype=np.float64)
        return total, words.per_doc

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and confidence. The votes count as of independent words only in part: their sum is
        divided by the root of their number."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        total, counts = self.votes(texts)
        scaled = total / np.sqrt(np.maximum(counts, 1))[:, None]
        share = np.exp(scaled - scaled.max(1, keepdims=True))
        best = share.argmax(1)
        score = np.where(counts > 0, share.max(1) / share.sum(1), 0.0)
        return [self.languages[b] if c else UNDETERMINED for b, c in zip(best.tolist(), counts.tolist(), strict=True)], score


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = 4000,
                  max_chars: int = 20_000) -> LanguageModel:
    """Learn from about ``max_rows`` texts, the same number of each language if there are as many.

    They are drawn by a hash of the text from those of up to ``max_chars``, and copies of a text are drawn once, which bounds what reaches the
    driver. Rows without text or language are left out.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).where(
        F.col("lang").isNotNull() & (F.length("text") <= max_chars))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.fit([], [])
    rates = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, max_rows / len(counts) / n))))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 < rates[F.col("lang")]).distinct().toPandas()
    return LanguageModel.fit(drawn["text"].tolist(), drawn["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every document.

    Texts that are NULL or have no letter get ``und`` and 0. Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, "lang_pred string, lang_score double", lambda: lambda texts: list(shared.value.predict(texts)))
