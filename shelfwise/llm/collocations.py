"""Phrases whose words belong together, found by fingerprints of all runs of words.

Prefix sums of a polynomial over hashed words give the fingerprint of any run by one subtraction. Counting goes from
short phrases to long ones: a phrase can only be frequent if the shorter ones in it are, and a bitmap of fixed size says which of those
may be. The bitmap never hides a frequent phrase; when it fills up, more fingerprints are counted, with the same result.
Counts carry a pointer to one text with the phrase and the range of a second fingerprint: where it differs, different phrases share the first one
and are counted apart. Only frequent phrases are read back from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved
from shelfwise.llm.tokens import Words, mix, text_batches

LONGEST = 5
#: Bits of the bitmap of what may be frequent: 8 MB.
FILTER_BITS = 26
#: Sizes counted in one pass over the texts.
_PASSES = ((1, 2), (3,), (4, 5))
#: What each byte is once A-Z are in lower case: 0 in a word, 1 a blank, 2 the end of a piece.
_KINDS = np.array([2 if chr(c) in ".,;:!?\n\v\f\r" else int(c in (32, 9)) for c in range(256)], np.uint8)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BASE, _OTHER = 0xD1342543DE82EF93, 0xAF251AF3B0F025B3


@cache
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, b, np.uint64)]), dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64)))


class Runs:
    """Fingerprints of runs of words that lie within one piece of one text."""

    def __init__(self, texts: list[str], seeds: np.ndarray, bits: int):
        self.raw = [t.encode("utf-8", "replace") for t in texts]
        chars = np.frombuffer(b"".join(self.raw).translate(_LOWER), np.uint8)
        kinds = _KINDS[chars]
        self.chars = chars
        self.words = words = Words(chars, kinds == 0, np.fromiter(map(len, self.raw), np.int64, len(self.raw)))
        # both grow along the batch, so their sum tells pieces and texts apart
        self.piece = np.cumsum(kinds == 2)[words.start] + words.doc if len(words.start) else np.zeros(0, np.int64)
        self.seed = mix(seeds)[words.doc] if len(words.start) else np.zeros(0, np.uint64)
        self.mask = np.uint64((1 << bits) - 1)
        self.n = len(words.start)
        self.prefix: dict[int, np.ndarray] = {}

    def _other_hash(self) -> np.ndarray:
        """A hash of words that is independent of the first."""
        at = self.words.position()
        values = mix(self.words.chars.astype(np.uint64) + np.uint64(257)) * _powers(_OTHER, 1 << 12)[0][at % (1 << 12)] + mix(at // (1 << 12))
        return mix(np.add.reduceat(mix(values), self.words.offset))

    def _sums(self, base: int) -> tuple[np.ndarray, np.ndarray]:
        size = 1 << max(self.n, 1).bit_length()
        up, down = _powers(base, size)
        if base not in self.prefix:
            hashes = (self.words.hash() if base == _BASE else self._other_hash()) if self.n else np.zeros(0, np.uint64)
            self.prefix[base] = np.concatenate([[np.uint64(0)], np.cumsum(hashes * up[:self.n], dtype=np.uint64)])
        return self.prefix[base], down

    def whole(self, size: int) -> np.ndarray:
        """First words of all runs of ``size`` words."""
        return np.flatnonzero(self.piece[size - 1:] == self.piece[:max(self.n - size + 1, 0)])

    def prints(self, first: np.ndarray, size: int, base: int = _BASE) -> np.ndarray:
        """Fingerprints of the runs of ``size`` words that begin at ``first``, different in every language."""
        sums, down = self._sums(base)
        out = mix((sums[first + size] - sums[first]) * down[first] + self.seed[first] * np.uint64(2 * size + 1))
        return out & self.mask if base == _BASE else out

    def text(self, first: int, size: int) -> str:
        places = zip(self.words.start[first:first + size], self.words.length[first:first + size], strict=True)
        return b" ".join(self.chars[s:s + n].tobytes() for s, n in places).decode("utf-8", "replace")


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Bits of FILTER_BITS, those set at which a key of column ``key`` lies."""
    at = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    found = (keys.select(F.shiftright(at, 6).alias("block"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
             .groupBy("block").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[found["block"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (bitmap[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _seeds(part: pa.RecordBatch) -> np.ndarray:
    return part.column("seed").to_numpy(zero_copy_only=False).view(np.uint64)


def _word_counts(bits: int):
    """Words of each language (lang), and occurrences by place in the bitmap (no lang)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_batches(batches, "text"):
            runs = Runs(texts, _seeds(part), bits)
            places, n = _places(runs.prints(np.arange(runs.n), 1))
            by_lang = pa.table({"lang": part.column("lang"), "n": runs.words.per_doc}).group_by("lang").aggregate([("n", "sum")])
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([pa.nulls(len(places), pa.string()), by_lang["lang"].combine_chunks().cast(pa.string())]),
                pa.array(np.concatenate([places, np.zeros(by_lang.num_rows, np.int64)])),
                pa.array(np.concatenate([n, by_lang["n_sum"].to_numpy()]).astype(np.int64))], ["lang", "key", "n"])
    return run


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the bitmap and how many of the keys have each."""
    places, n = np.unique(keys & np.uint64((1 << FILTER_BITS) - 1), return_counts=True)
    return places.astype(np.int64), n


def _likely(runs: Runs, size: int, known: int, bitmap: np.ndarray) -> np.ndarray:
    """First words of the runs of ``size`` words whose inner runs of ``known`` words (or themselves, if shorter) are all marked."""
    known, marked = min(size, known), np.zeros(runs.n + LONGEST, bool)
    inner, first = runs.whole(known), runs.whole(size)
    marked[inner] = _marked(bitmap, runs.prints(inner, known))
    for k in range(size - known + 1):
        first = first[marked[first + k]]
    return first


def _pair_counts(shared, bits: int):
    """Occurrences of pairs of likely words by place in the bitmap. These rows are narrow: most pairs are rare and end here."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_batches(batches, "text"):
            runs = Runs(texts, _seeds(part), bits)
            places, n = _places(runs.prints(_likely(runs, 2, 1, shared.value), 2))
            yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(n.astype(np.int64))], ["key", "n"])
    return run


def _posted(sizes: tuple[int, ...], known: int, shared, bits: int):
    """Likely runs of the given sizes, counted in each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_batches(batches, "text"):
            runs = Runs(texts, _seeds(part), bits)
            pointers = part.column("text_key").to_numpy(zero_copy_only=False)
            for size in sizes:
                first = _likely(runs, size, known, shared.value)
                keys, checks = runs.prints(first, size), runs.prints(first, size, _OTHER).view(np.int64)
                order = np.argsort(keys, kind="stable")
                keys, checks, texts_of = keys[order], checks[order], pointers[runs.words.doc[first[order]]]
                new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                if len(new):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(new), size, np.int32)), _signed(keys[new]), pa.array(np.diff(new, append=len(keys)).astype(np.int64)),
                        pa.array(np.minimum.reduceat(checks, new)), pa.array(np.maximum.reduceat(checks, new)),
                        pa.array(np.minimum.reduceat(texts_of, new))], ["size", "key", "n", "low", "high", "pointer"])
    return run


def _apart(shared, bits: int):
    """Occurrences of marked fingerprints by their second fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_batches(batches, "text"):
            runs, pointers = Runs(texts, _seeds(part), bits), part.column("text_key").to_numpy(zero_copy_only=False)
            for size in range(1, LONGEST + 1):
                first = runs.whole(size)
                keys = runs.prints(first, size)
                there = _marked(shared.value, keys)
                first, keys = first[there], keys[there]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(first), size, np.int32)), _signed(keys), _signed(runs.prints(first, size, _OTHER)),
                    pa.array(pointers[runs.words.doc[first]])], ["size", "key", "check", "pointer"])
    return run


def _read_back(pointed, wanted, bits: int):
    """Wanted phrases of the texts that are pointed to, with the fingerprints of both parts of every cut."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([("size", pa.int32()), ("key", pa.int64()), ("check", pa.int64()), ("pointer", pa.int64()), ("lang", pa.string()), ("phrase", pa.string()),
                           ("parts", pa.list_(pa.struct([("size", pa.int32()), ("key", pa.int64()), ("check", pa.int64())])))])
        for whole in batches:
            there = _marked(pointed.value, whole.column("text_key").to_numpy(zero_copy_only=False).view(np.uint64))
            for part, texts in text_batches(iter([whole.filter(pa.array(there))]), "text"):
                runs, pointers, langs = Runs(texts, _seeds(part), bits), part.column("text_key"), part.column("lang")
                for size in range(2, LONGEST + 1):
                    first = runs.whole(size)
                    keys = runs.prints(first, size)
                    likely = _marked(wanted.value, keys)
                    first, keys = first[likely], keys[likely]
                    docs = runs.words.doc[first]
                    checks = runs.prints(first, size, _OTHER)
                    once = np.unique(np.stack([docs.astype(np.uint64), keys, checks]), axis=1, return_index=True)[1] if len(first) else first
                    first, keys, checks, docs = first[once], keys[once], checks[once], docs[once]
                    # left parts of 1 .. size-1 words, then the right parts of the same cuts
                    cuts = [(k, first) for k in range(1, size)] + [(size - k, first + k) for k in range(1, size)]
                    prints = [(n, runs.prints(at, n).view(np.int64).tolist(), runs.prints(at, n, _OTHER).view(np.int64).tolist()) for n, at in cuts]
                    parts = [[{"size": n, "key": a[i], "check": b[i]} for n, a, b in prints] for i in range(len(first))]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(first), size, np.int32)), _signed(keys), _signed(checks), pointers.take(pa.array(docs)), langs.take(pa.array(docs)).cast(pa.string()),
                        pa.array([runs.text(f, size) for f in first.tolist()], pa.string()), pa.array(parts, types.field("parts").type)], schema=types)
    return run


def frequent_runs(rows: DataFrame, least: int, words: DataFrame, bits: int = 64) -> DataFrame:
    """Exact counts of all runs of up to LONGEST words that occur at least ``least`` times: size, key, check, n, pointer.

    ``rows``: text, lang, seed, text_key; ``words``: occurrences by place in the bitmap.
    """
    spark, known, found = rows.sparkSession, 2, None
    marked = _bitmap(words.where(F.col("lang").isNull() & (F.col("n") >= least)))
    shared = spark.sparkContext.broadcast(marked)
    pairs = rows.mapInArrow(_pair_counts(shared, bits), "key int, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    marked = marked | _bitmap(pairs.select(F.col("key").cast("long").alias("key")))
    for sizes in _PASSES:
        shared = spark.sparkContext.broadcast(marked)
        counted = saved(rows.mapInArrow(_posted(sizes, known, shared, bits), "size int, key long, n long, low long, high long, pointer long")
                        .groupBy("size", "key").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.min("pointer").alias("pointer"))
                        .where(F.col("n") >= least), "frequent-phrases")
        found = counted if found is None else found.unionByName(counted)
        known = sizes[-1]
        marked = _bitmap(counted.where(F.col("size") == known))
    single = found.where("low = high").select("size", "key", F.col("low").alias("check"), "n", "pointer")
    shared_keys = found.where("low <> high").select("size", "key")
    if shared_keys.isEmpty():
        return single
    shared = spark.sparkContext.broadcast(_bitmap(shared_keys))
    apart = (rows.mapInArrow(_apart(shared, bits), "size int, key long, check long, pointer long").join(shared_keys, ["size", "key"], "left_semi")
             .groupBy("size", "key", "check").agg(F.count("*").alias("n"), F.min("pointer").alias("pointer")).where(F.col("n") >= least))
    return single.unionByName(saved(apart, "phrases-apart"))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang", bits: int = 64) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language whose words occur together more often than apart.

    A-Z are put in lower case; phrases don't reach over ``.,;:!?`` or line ends. Of the phrases with at least ``least`` occurrences, those that always
    stand within one longer phrase are left out. Returns lang (NULL: ``und``), ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its two
    parts, cut where the score is lowest, then earliest), ``n`` (words of the language) and ``score`` = floor(1000 a n / (l r)). NULL, empty
    and wordless texts add nothing; repeated rows count each. ``bits`` is the length of the first fingerprint: fewer give the same result, with more collisions to settle.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{text}`").alias("text"), F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang")).where("length(text) > 0")
    rows = rows.select("text", "lang", F.xxhash64("lang").alias("seed"), F.xxhash64("lang", "text").alias("text_key"))
    words = saved(rows.mapInArrow(_word_counts(bits), "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
                  .where(F.col("lang").isNotNull() | (F.col("n") >= least)), "word-counts")
    counts = saved(frequent_runs(rows, least, words, bits), "phrase-counts")
    wanted = counts.where("size > 1")
    pointed, marked = (spark.sparkContext.broadcast(_bitmap(wanted.select(F.col(c).alias("key")))) for c in ("pointer", "key"))
    found = rows.mapInArrow(_read_back(pointed, marked, bits), "size int, key long, check long, pointer long, lang string, phrase string, "
                                                               "parts array<struct<size:int,key:long,check:long>>")
    phrases = saved(found.join(wanted, ["size", "key", "check", "pointer"]).dropDuplicates(["size", "key", "check"]).withColumnRenamed("n", "a"), "phrases")

    # a phrase that lies in a longer one as often as anywhere also lies in one that is a word longer as often
    inner = phrases.where("size > 2").select("a", F.explode(F.array(F.col("parts")[F.col("size") - 2], F.col("parts")[F.col("size") - 1])).alias("p"))
    within = inner.groupBy("p.size", "p.key", "p.check").agg(F.max("a").alias("within"))
    kept = phrases.join(within, ["size", "key", "check"], "left").where("within is null or within < a")
    parts = kept.select("size", "key", "check", "a", "lang", "phrase", F.posexplode("parts").alias("at", "p"))
    parts = parts.select(F.struct("size", "key", "check", "a", "lang", "phrase").alias("of"), "at", F.col("p.size").alias("size"), F.col("p.key").alias("key"), F.col("p.check").alias("check"))
    cuts = (parts.join(counts.select("size", "key", "check", "n"), ["size", "key", "check"])
            .groupBy("of", (F.col("at") % (F.col("of.size") - 1)).alias("cut"))
            .agg(F.max(F.when(F.col("at") < F.col("of.size") - 1, F.col("n"))).alias("l"), F.max(F.when(F.col("at") >= F.col("of.size") - 1, F.col("n"))).alias("r")))
    totals = words.where("lang is not null").select(F.col("lang").alias("of_lang"), F.col("n").alias("total"))
    scored = cuts.join(totals, F.col("of.lang") == F.col("of_lang")).withColumn(
        "score", F.expr("(cast(of.a as decimal(38,0)) * total * 1000) div (cast(l as decimal(38,0)) * r)"))
    best = scored.groupBy("of", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    flat = best.select("of.lang", "of.phrase", "of.a", "best.l", "best.r", F.col("total").alias("n"), "best.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return flat.withColumn("rank", place).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
