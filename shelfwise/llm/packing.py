"""Packing documents into training sequences along a space-filling curve.

Each document's token counts are hashed and projected to three dimensions; its place on a Hilbert curve
through them puts similar documents next to each other. The corpus is laid along the curve as one
stream of tokens and cut every ``length`` tokens: only the last sequence has room left over.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from statistics import NormalDist
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.storage import saved
from shelfwise.llm.tokens import held, let_go, map_texts, mix

DIMENSIONS, BITS = 3, 10
#: Tokens in one stretch of the curve, which one task lays out in order.
STRETCH = 2_000_000
#: Bytes of chunks that a worker remembers; each counts as its characters and about 200 for the rest.
_CACHED, _EACH = 60_000_000, 200
#: ASCII signs right after a Latin letter. Apostrophes are left out, as tokenizers know contractions.
_SIGN = re.compile(r"[!-&(-/:-@\[-`{-~](?<=[a-zß-öø-ÿ].)")
#: Places of the table that tells whether a chunk was met in an earlier batch.
_MET = 1 << 22
#: Words that are encoded as one text.
_JOINED = 500


def _keeps_plain_words(normalizer: dict | None) -> bool:
    """Whether a normalizer of a tokenizer's definition surely leaves a-z and single blanks as they are."""
    steps = normalizer["normalizers"] if normalizer and normalizer["type"] == "Sequence" else [normalizer or {"type": "NFC"}]
    blanks = {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}
    return all(step == blanks or step["type"] in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase") for step in steps)


class ChunkEncoder:
    """Token ids of texts, by way of their chunks between blanks and line feeds.

    For a tokenizer that drops white space and case a text's ids are those of its chunks in a row, and most
    chunks repeat, so they are remembered: all while there is room, then those met in a second batch. Signs that
    follow a word are chunks of their own if the tokenizer takes them apart too. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str, end: int):
        from tokenizers import Tokenizer, normalizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already; threads of each would add time and memory
        self.tokenizer = Tokenizer.from_str(definition)
        self.normalizer = self.tokenizer.normalizer
        self.plain = normalizers.Sequence([]) if _keeps_plain_words(json.loads(definition).get("normalizer")) else self.normalizer
        self.kind = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else "<u4")
        self.end = np.array([end], self.kind).tobytes()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.met = np.zeros(_MET, bool)
        self.size = 0
        self.choosy = False
        whole, parts = self._encode([" A  b\nc. \n"])[0], self._encode(["a", "b", "c."])
        self.by_chunk = whole == b"".join(parts)
        signed, *apart = self._encode(["ab.,c", "ab", ".,c"])
        self.signs_apart = signed == b"".join(apart)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        made = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in made]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of chunks of letters only, many to a text: each ends with the one token that closes a word."""
        lines = [words[i:i + _JOINED] for i in range(0, len(words), _JOINED)]
        out = []
        for line, ids in zip(lines, self._encode([" ".join(x) for x in lines]), strict=True):
            ends = (np.flatnonzero(self.last[np.frombuffer(ids, self.kind)]) + 1) * self.kind.itemsize
            if len(ends) == len(line):
                out += [ids[a:b] for a, b in zip([0, *ends.tolist()[:-1]], ends.tolist(), strict=True)]
            else:
                out += self._encode(line)
        return out

    def _chunks(self, text: str) -> list[str]:
        low = text.encode().lower().decode()  # A-Z only
        if any(s in low for s in self.special):
            low = text
        elif self.signs_apart:
            low = _SIGN.sub(r" \g<0>", low)
        return low.replace("\n", " ").split(" ")

    def _learn(self, new: set[str]) -> None:
        """Add the ids of new chunks to those known."""
        words = [c for c in new if c.isalpha()]
        others = list(new.difference(words))
        plain = [c for c in words if c.isascii() and c.islower()]
        words = [c for c in words if not (c.isascii() and c.islower())]
        self.tokenizer.normalizer = self.plain  # saves a quarter of the time
        self.known.update(zip(plain, self._words(plain), strict=True))
        self.tokenizer.normalizer = self.normalizer
        self.known.update(zip(words, self._words(words), strict=True))
        self.known.update(zip(others, self._encode(others), strict=True))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end token, as little-endian bytes."""
        if not self.by_chunk:
            return [ids + self.end for ids in self._encode(texts)]
        if self.size > _CACHED:
            self.known.clear()
            self.size = 0
            if self.choosy:
                self.met[:] = False
            self.choosy = True
        chunks = [self._chunks(t) for t in texts]
        new = set().union(*chunks).difference(self.known)
        self._learn(new)
        out = [b"".join([*map(self.known.__getitem__, c), self.end]) for c in chunks]
        self._forget_rare(list(new))
        return out

    def _forget_rare(self, new: list[str]) -> None:
        """Once there was no room for all, keep only those new chunks that an earlier batch had too: most others never come again."""
        at = np.fromiter(map(hash, new), np.int64, len(new)) % _MET
        again = self.met[at] | (not self.choosy)
        self.met[at] = True
        for chunk, keep in zip(new, again.tolist(), strict=True):
            if keep:
                self.size += len(chunk) + _EACH
            else:
                del self.known[chunk]


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of integer points [n, dimensions] below 2**bits."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns of the finer cells
        bit, below = 1 << level, (1 << level) - 1
        for i in range(n):
            turned = (x[i] & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    out = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            out = (out << 1) | ((x[i] >> level) & 1)
    return out


def _encoded(definition: str, end: int):
    def prepare():
        encode = held(("tokens", definition, end), lambda: ChunkEncoder(definition, end))
        size = max(encode.tokenizer.get_vocab_size(), end + 1)
        # dimension by token: a fixed random direction for each hashed token
        signs = (mix(np.arange(size * DIMENSIONS, dtype=np.uint64)) >> np.uint64(40)).astype(np.float32).reshape(-1, size) / (1 << 23) - 1

        def make(texts: list[str]) -> list:
            ids = encode(texts)
            flat = np.frombuffer(b"".join(ids), encode.kind)
            counts = np.array([len(x) for x in ids]) // encode.kind.itemsize
            begin = np.cumsum(counts) - counts
            sums = [np.add.reduceat(axis[flat], begin, dtype=np.float64) if len(texts) else np.zeros(0) for axis in signs]
            return [pa.array(ids, pa.binary()), counts, *(x / counts for x in sums)]
        return make
    return prepare


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = 4096,
                   end: int = 2) -> DataFrame:
    """Cut all documents into the pieces of sequences of ``length`` tokens.

    ``tokenizer`` is the definition (JSON) of a tokenizer; ``end`` follows every document. One row per piece:
    doc_id, start (tokens of the document before it), length, ids (little-endian, two or four bytes each by
    vocabulary size), id_bytes, doc_tokens, sequence_id, offset (place in the sequence). NULL and empty texts are the end token alone.
    Rows that repeat an id are documents of their own.
    """
    spark = docs.sparkSession
    axes = [f"v{i}" for i in range(DIMENSIONS)]
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    tokens = saved(map_texts(rows, "text", "ids binary, n long, " + ", ".join(f"{a} double" for a in axes),
                             _encoded(tokenizer, end), keep=["doc_id"]), "tokens")
    facts = tokens.agg(F.sum("n").alias("n"), *(f(a).alias(f"{f.__name__}_{a}") for a in axes for f in (F.avg, F.stddev_pop))).first()
    bell = [NormalDist(facts[f"avg_{a}"] or 0, max(facts[f"stddev_pop_{a}"] or 0, 1e-9)) for a in axes]
    edges = np.array([[d.inv_cdf(k / (1 << BITS)) for k in range(1, 1 << BITS)] for d in bell])

    @F.pandas_udf(T.LongType())
    def place(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
        cells = [np.searchsorted(e, v.to_numpy()) for e, v in zip(edges, (a, b, c), strict=True)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), BITS))

    # the low bits spread documents of one cell, such as copies, over several stretches
    low = F.pmod(F.xxhash64("doc_id", "n"), F.lit(1 << 20))
    keyed = tokens.withColumn("curve", F.shiftleft(place(*axes), 20) + low)
    stretches = max(1, min(10_000, (facts["n"] or 0) // STRETCH))
    shares = [k / stretches for k in range(1, stretches)]
    places = saved(keyed.select("curve", "n"), "places")
    bounds = np.array(places.agg(F.percentile_approx("curve", shares, 100 * stretches)).first()[0] or [] if shares else [], np.int64)

    @F.pandas_udf(T.IntegerType())
    def stretch(curve: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, curve.to_numpy()).astype(np.int32))

    keyed = keyed.withColumn("stretch", stretch("curve"))
    sums = {r["stretch"]: r["n"] for r in places.groupBy(stretch("curve").alias("stretch")).agg(F.sum("n").alias("n")).collect()}
    begin = np.concatenate([[0], np.cumsum([sums.get(k, 0) for k in range(stretches)])])

    id_type = dict(rows.dtypes)["doc_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()  # the encoder is as large as all else here
        now, at = None, 0
        for batch in batches:
            source, pieces = [], []
            for i, (part, ids, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("stretch", "ids", "n")), strict=True)):
                if part != now:
                    now, at = part, int(begin[part])
                width, start = len(ids) // n, 0
                while start < n:
                    size = min(n - start, length - at % length)
                    source.append(i)
                    pieces.append((start, size, ids[start * width:(start + size) * width], width, n, at // length, at % length))
                    start, at = start + size, at + size
            columns = list(zip(*pieces, strict=True)) if pieces else [[]] * 7
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(source, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "start", "length", "ids", "id_bytes", "doc_tokens", "sequence_id", "offset"])

    return (keyed.select("doc_id", "ids", "n", "curve", "stretch").repartition("stretch")
            .sortWithinPartitions("stretch", "curve", "doc_id")
            .mapInArrow(cut, f"doc_id {id_type}, start long, length long, ids binary, id_bytes int, doc_tokens long, "
                             "sequence_id long, offset long"))


@F.pandas_udf(T.LongType())
def _checksum(ids: pd.Series, id_bytes: pd.Series) -> pd.Series:
    return pd.Series([crc32(np.frombuffer(x, f"<u{b}").astype("<u4").tobytes()) for x, b in zip(ids, id_bytes, strict=True)], dtype="int64")


def ids_checksum(ids: str, id_bytes: str):
    """CRC-32 of a piece's ids as little-endian unsigned 32-bit integers."""
    return _checksum(ids, id_bytes)
