"""Encoding and decoding with a SentencePiece model on the tokenizers library.

The model file is read field by field and rebuilt: its normaliser, the mark for blanks, unigram scores or merges in order of
score, and bytes for characters without a piece. Texts are encoded in chunks that no piece reaches over.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.tokens import held, map_texts

BLANK = "▁"
#: Piece types of the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
#: Chunks that a worker remembers, about 60 MB.
_REMEMBERED = 250_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, data[at:at + size]
        at += size


@dataclass
class Model:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    charsmap: bytes = b""
    blank_first: bool = True
    single_blanks: bool = True

    @classmethod
    def parse(cls, data: bytes) -> Model:
        out = cls()
        for name, value in _fields(data):
            if name == 1:
                piece = dict(_fields(value))
                out.pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif name == 2:
                out.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif name == 3:
                rules = dict(_fields(value))
                out.charsmap, out.blank_first, out.single_blanks = rules.get(2, b""), bool(rules.get(3, 1)), bool(rules.get(4, 1))
        return out


class PieceCodec:
    """Ids of texts and texts of ids, as the SentencePiece library has them."""

    def __init__(self, data: bytes):
        from tokenizers import Tokenizer, models, normalizers

        model = self.model = Model.parse(data)
        if model.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models can be rebuilt")
        ids = {p: i for i, (p, _, _) in enumerate(model.pieces)}
        unknown = next(i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN)
        by_bytes = any(kind == BYTE for _, _, kind in model.pieces)
        self.unknown, self.by_byte = unknown, None
        if model.kind == UNIGRAM:
            # texts never match pieces of other kinds, so these get names that no text has; bytes are filled in afterwards
            rebuilt = models.Unigram([(p if kind in (NORMAL, USER_DEFINED) else f"\0{i}", s) for i, (p, s, kind) in enumerate(model.pieces)], unknown, False)
            self.by_byte = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(model.pieces) if kind == BYTE} or None
        else:
            usable = {p: (-s, i) for i, (p, s, kind) in enumerate(model.pieces) if kind in (NORMAL, USER_DEFINED)}
            merges = [(p[:k], p[k:]) for p in sorted(usable, key=usable.get) for k in range(1, len(p)) if p[:k] in usable and p[k:] in usable]
            rebuilt = models.BPE(ids, merges, unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=by_bytes)
        self.tokenizer = Tokenizer(rebuilt)
        self.charsmap = normalizers.Precompiled(model.charsmap) if model.charsmap else None
        # a chunk may end wherever no piece goes on
        inner = [p for p, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED) and (re.search(f"[^{BLANK}]{BLANK}", p) or "\n" in p)]
        self.chunk = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n") if not inner else re.compile("(?s).+")
        self.known: dict[str, np.ndarray] = {}
        self.bytes = [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN
                      else p.replace(BLANK, " ").encode() for p, _, kind in model.pieces]

    def _normal(self, text: str) -> str:
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.single_blanks:
            text = re.sub(" {2,}", " ", text).strip(" ")
        return (" " * (self.model.blank_first and text != "") + text).replace(" ", BLANK)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian 32-bit integers. New chunks are encoded together, on all threads that the library may use."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        chunks = [self.chunk.findall(self._normal(t)) for t in texts]
        new = list(set().union(*chunks).difference(self.known))
        made = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((c, np.array(self._with_bytes(c, e.ids), "<i4").tobytes()) for c, e in zip(new, made, strict=True))
        return [b"".join(map(self.known.__getitem__, c)) for c in chunks]

    def _with_bytes(self, chunk: str, ids: list[int]) -> list[int]:
        """The ids with unknown characters as their bytes, if a unigram model has those."""
        if not self.by_byte or self.unknown not in ids:
            return ids
        found = self.tokenizer.encode(chunk, add_special_tokens=False)
        out = []
        for i, (start, end) in zip(found.ids, found.offsets, strict=True):
            out += [self.by_byte[b] for b in chunk[start:end].encode()] if i == self.unknown else [i]
        return out

    def decode(self, ids: list[bytes]) -> list[str]:
        """Texts of ids; the blank put before the first word is taken off again."""
        out = []
        for row in ids:
            text = b"".join(map(self.bytes.__getitem__, np.frombuffer(row, "<i4").tolist())).decode("utf-8", "replace")
            out.append(text[1:] if self.model.blank_first and text[:1] == " " else text)
        return out


def codec(data: bytes) -> PieceCodec:
    """One codec for all tasks of a worker process that use this model."""
    return held(("pieces", data), lambda: PieceCodec(data))


def differences(data: bytes, texts: list[str]) -> list[str]:
    """Those texts that the SentencePiece library encodes otherwise."""
    from sentencepiece import SentencePieceProcessor

    theirs = SentencePieceProcessor(model_proto=data).encode(texts)
    ours = codec(data).encode(texts)
    return [t for t, a, b in zip(texts, theirs, ours, strict=True) if np.array(a, "<i4").tobytes() != b]


def _id_lists(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` (array of int) to every document; NULL and empty texts have none.

    An input column named ``piece_ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        own = codec(shared.value)
        return lambda texts: [_id_lists(own.encode(texts))]
    return map_texts(docs, text, "piece_ids array<int>", prepare)


def encode_and_verify(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` and ``round_trip``, whether they decode to the text again, in one pass.

    NULL counts as an empty text, which has no pieces and comes back. Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        own = codec(shared.value)

        def make(texts: list[str]) -> list:
            ids = own.encode(texts)
            return [_id_lists(ids), [a == b for a, b in zip(own.decode(ids), texts, strict=True)]]
        return make
    return map_texts(docs, text, "piece_ids array<int>, round_trip boolean", prepare)


def decode_pieces(docs: DataFrame, model: bytes, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Add the text of an id array as column ``into`` (which replaces one of that name); NULL decodes to NULL."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.StringType())
    def decoded(rows):
        back = codec(shared.value).decode([np.asarray([] if r is None else r, "<i4").tobytes() for r in rows])
        return rows.where(rows.isna(), back)

    return docs.withColumn(into, decoded(F.col(f"`{ids}`")))
