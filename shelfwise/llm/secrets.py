"""Secrets in texts, by way of a ledger of scanned contents.

Every distinct text is a blob, named by its SHA-256. The ledger is a Parquet table of blobs with the
version of the rules that scanned them and what was found. A scan reads only blobs that this version has
not seen, then joins the findings back to every row that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.tokens import text_batches
from shelfwise.sources.tables import path_exists

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` for which ``holds``; texts without any of ``needles`` (in lower case) are not searched."""

    kind: str
    pattern: re.Pattern
    needles: tuple[str, ...] = ()
    holds: Callable[[re.Match], bool] = bool


#: In the order in which spans with the same start are listed. Change RULES_VERSION with them.
RULES = (
    Rule("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I),
         ("password", "passwd", "secret", "token", "apikey", "api_key"), lambda m: len(m[2]) >= 6),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), ("akia",), lambda m: len(m[0]) >= 20),
    Rule("hex", re.compile(r"[0-9a-f]{24,}")),
    Rule("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?"), ("private key-----",)),
    Rule("hosting_token", re.compile(r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,})"), ("gh", "glpat-")),
    Rule("chat_token", re.compile(r"\bxox[abeoprs]-[A-Za-z0-9-]{10,}"), ("xox",)),
    Rule("web_token", re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), ("eyj",)),
    Rule("url_login", re.compile(r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/@]{3,100}@"), ("://",)),
)
RULES_VERSION = 1


def find_secrets(text: str) -> list[dict]:
    """All spans by start, then kind; offsets count code points, the end is exclusive."""
    low, found = text.lower(), []
    for place, rule in enumerate(RULES):
        if not rule.needles or any(x in low for x in rule.needles):
            found += [(m.start(), place, m.end()) for m in rule.pattern.finditer(text) if rule.holds(m)]
    return [{"kind": RULES[place].kind, "start": start, "end": end} for start, place, end in sorted(found)]


def _once_per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out blobs that this task has passed on before: a text with many copies isn't shuffled with them."""
    seen: set[bytes] = set()
    for batch in batches:
        new = []
        for blob in batch.column("blob").to_pylist():
            new.append(blob not in seen)
            seen.add(blob)
        yield batch.filter(pa.array(new))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for part, texts in text_batches(_once_per_task(batches), "text"):
        spans = pa.array([find_secrets(t) for t in texts], span)
        yield pa.RecordBatch.from_arrays([part.column("blob"), spans], ["blob", "secrets"])


def scan_secrets(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Add ``secrets`` (kind, start, end; by start) to every row, scanning only texts new to the ledger at ``ledger``.

    The ledger is created if missing and otherwise appended to. NULL counts as an empty text, which has no
    secrets. Repeated rows and texts get the same spans. An input column named ``secrets`` is replaced.
    """
    spark = docs.sparkSession
    blob = F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256))
    blobs = docs.where(F.length(f"`{text}`") > 0).select(blob.alias("blob"), F.col(f"`{text}`").alias("text"))
    blobs = blobs.mapInArrow(_once_per_task, "blob binary, text string")
    if path_exists(spark, ledger):
        done = spark.read.parquet(ledger).where(F.col("rules") == RULES_VERSION)
        blobs = blobs.join(done.select("blob"), "blob", "left_anti")
    (blobs.repartition("blob").mapInArrow(_scan, f"blob binary, secrets {SPANS}").withColumn("rules", F.lit(RULES_VERSION))
     .write.mode("append").parquet(ledger))
    found = spark.read.parquet(ledger).where((F.col("rules") == RULES_VERSION) & (F.size("secrets") > 0))
    found = found.select(F.col("blob").alias("__blob"), F.col("secrets").alias("__secrets"))
    rows = docs.drop("secrets").withColumn("__own", blob)
    return (rows.join(found, F.col("__own") == F.col("__blob"), "left")
            .withColumn("secrets", F.coalesce("__secrets", F.array().cast(SPANS))).drop("__own", "__blob", "__secrets"))


@F.pandas_udf(T.StringType())
def _mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans, strict=True):
        at, parts = 0, []
        for s in found if text is not None else ():
            if s["end"] > at:
                parts += [text[at:s["start"]], "[SECRET]" if s["start"] >= at else ""]
                at = s["end"]
        out.append("".join([*parts, text[at:]]) if at else text)
    return pd.Series(out, dtype=object)


def without_secrets(text: str | Column, secrets: str | Column) -> Column:
    """The text with every span replaced by ``[SECRET]``; overlapping spans become one."""
    return _mask(text, secrets)
