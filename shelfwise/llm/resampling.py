"""Drawing documents that look like a target collection, by importance weights.

Runs of one to three words are hashed into buckets and counted in the whole corpus and in the target. A
document's weight sums, over its features, how much more often the target has each. Random noise on top of the weights turns a plain
order by score into a draw without replacement. Ranks come from a parallel sort by regular sampling: every task sorts its own
rows and names a few at regular places, these give the borders of segments, each segment is sorted for itself, and the
sizes of those before it give its first rank.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved
from shelfwise.llm.tokens import map_texts, text_batches

BUCKETS, LONGEST = 10_000, 3
#: Rows in one sorted segment, about, and samples taken for each segment.
SEGMENT, SAMPLES = 20_000, 16
#: A-Z in lower case; all other ASCII characters but a-z and 0-9 part words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_BLOCK = 1 << 18


def feature_buckets(text: str) -> tuple[np.ndarray, int]:
    """Bucket of every run of up to LONGEST words (repeats included), and the number of words."""
    words = text.encode("utf-8", "replace").translate(_LETTERS).split()
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts, found = np.concatenate([[0], ends[:-1] + 1]), []
    for size in range(1, min(LONGEST, len(words)) + 1):
        first, last = starts[:len(words) - size + 1], ends[size - 1:]
        for i in range(0, len(first), _BLOCK):
            places = zip(first[i:i + _BLOCK].tolist(), last[i:i + _BLOCK].tolist(), strict=True)
            found.append(np.fromiter((crc32(line[a:b]) % BUCKETS for a, b in places), np.int64))
    return np.concatenate(found) if found else np.zeros(0, np.int64), len(words)


def feature_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often features of each bucket occur in all texts; NULL has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, texts in text_batches(batches, "text"):
            for one in texts:
                total += np.bincount(feature_buckets(one)[0], minlength=BUCKETS)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])
    sums = (docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(BUCKETS, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weighted_documents(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the gains of all features of the whole text.

    NULL, empty texts and those without words have 0 in all three. Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(texts: list[str]) -> list:
        rows = []
        for one in texts:
            buckets, words = feature_buckets(one)
            rows.append((words, len(buckets), int(shared.value[buckets].sum())))
        return list(np.array(rows, np.int64).reshape(-1, 3).T)
    return map_texts(docs, text, "n_words long, n_features long, weight long", lambda: weigh)


def _samples(step: int):
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # tasks begin at different places, so that many short runs are sampled as one long one would be
        at = -(TaskContext.get().partitionId() * 0x9E3779B1 % step)
        for batch in batches:
            yield batch.take(pa.array(range(at % step, batch.num_rows, step), pa.int64()))
            at -= batch.num_rows
    return pick


def highest_ranked(rows: DataFrame, score: str, key: str, percent: int, eligible: str) -> DataFrame:
    """Add ``rank`` (1, 2, ...) to the highest ``percent`` per cent of the eligible rows by score, rounded down; others have NULL.

    Ties go to the smaller key, an integer; rows that repeat a key too are taken in any order. Scores are integers, never NULL; a NULL key
    comes last. An input column named ``rank`` is replaced.
    """
    rows = rows.drop("rank")
    order = [F.col(f"`{score}`").desc(), F.col(f"`{key}`").asc_nulls_last()]
    n = rows.where(eligible).count()
    drawn, segments = n * percent // 100, min(10_000, n // SEGMENT + 1)
    step = max(1, n // (segments * SAMPLES))
    last = (1 << 63) - 1
    picked = (rows.where(eligible).select(F.col(f"`{score}`").cast("long").alias("s"), F.coalesce(F.col(f"`{key}`"), F.lit(last)).cast("long").alias("k"))
              .sortWithinPartitions(F.desc("s"), "k").mapInArrow(_samples(step), "s long, k long").collect())
    picked = sorted((-r["s"], r["k"]) for r in picked)
    borders = [picked[i * len(picked) // segments] for i in range(1, segments)] if picked else []

    @F.pandas_udf("int")
    def segment(s, k):
        places = zip((-s).tolist(), k.fillna(last).astype("int64").tolist(), strict=True)
        return s.__class__([bisect_left(borders, p) for p in places], dtype="int32")

    placed = saved(rows.withColumn("__segment", F.when(F.expr(eligible), segment(F.col(f"`{score}`").cast("long"), F.coalesce(F.col(f"`{key}`"), F.lit(last)).cast("long")))), "segments")
    sizes = {r[0]: r[1] for r in placed.where("__segment is not null").groupBy("__segment").count().collect()}
    begin, total = {}, 0
    for i in sorted(sizes):
        begin[i], total = total, total + sizes[i]
    # only segments that reach into the draw are exchanged
    within = [i for i in begin if begin[i] < drawn]
    first = F.element_at(F.create_map(*(F.lit(x) for i in within for x in (i, begin[i]))), F.col("__segment")) if within else F.lit(0)
    exchanged = F.coalesce(F.col("__segment") <= (within[-1] if within else -1), F.lit(False))
    place = F.row_number().over(Window.partitionBy("__segment").orderBy(*order)) + first
    ranked = placed.where(exchanged).withColumn("rank", place.cast("long")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(placed.where(~exchanged).withColumn("rank", F.lit(None).cast("long"))).drop("__segment")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Draw ``percent`` per cent of the documents of at least ``least_words`` words, those like the ``target`` texts more likely.

    Returns one row per document: its id, ``n_words``, ``n_features``, ``weight``, ``score`` (weight and noise in thousandths; the
    noise depends on seed and id alone) and ``rank`` in the draw, NULL if not drawn. Documents without words have weight 0. An empty target or corpus
    is allowed. Ids are integers; rows that repeat one are documents of their own. A NULL id has the noise of an empty one.
    """
    gains = bucket_gains(feature_counts(docs, text), feature_counts(target, text))
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    weighted = weighted_documents(rows, gains).drop("text")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = saved(weighted.withColumn("score", F.col("weight") + noise), "scores")
    out = highest_ranked(scored, "score", "doc_id", percent, f"n_words >= {int(least_words)}")
    return out.withColumnRenamed("doc_id", doc_id)
