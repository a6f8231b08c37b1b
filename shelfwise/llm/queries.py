"""Corpus jobs: each applies one operator to a whole table of a data folder and returns a digest by row.

Every function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.collocations import collocations
from shelfwise.llm.embeddings import near_duplicate_vectors
from shelfwise.llm.fingerprints import likeness, packed, sketch, with_next
from shelfwise.llm.language import fit_languages, identify_languages
from shelfwise.llm.licenses import scan_licenses
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.packing import ids_checksum, pack_documents
from shelfwise.llm.pages import extract_main_text
from shelfwise.llm.resampling import resample
from shelfwise.llm.secrets import scan_secrets
from shelfwise.llm.sentencepieces import encode_and_verify
from shelfwise.llm.toxicity import fit_toxicity, score_toxicity
from shelfwise.sources.tables import new_run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether an id belongs to a fold, by the CRC-32 of its text; NULL belongs to none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out third."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~_fold("doc_id", 3, 1)))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", _fold("doc_id", 3, 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_and_verify(read(spark, folder, "documents").select("doc_id", "text"), model)
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "round_trip")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read(spark, folder, "documents"), shingle=2, percent=80)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases of every document: places of the base phrases, labels of all detections and a confidence."""
    found = scan_licenses(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.array_sort(F.col("base.label"))
    strongest = F.array_max(F.concat(F.transform("licenses", lambda x: x["priority"]), F.transform("base", lambda x: F.lit(2))))
    return found.select(
        "doc_id", "n_words", F.aggregate("base", F.lit(0).cast("long"), lambda n, x: n + x["n"]).alias("n_base"),
        F.array_min("base.first").cast("long").alias("first_word"), F.array_max("base.last").cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("licenses.label"))), ",").alias("labels"),
        F.when(strongest == 3, 0.95).when(strongest == 2, 0.8).when(strongest == 1, 0.4).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the documents outside the held-out fifth."""
    docs = read(spark, folder, "documents")
    model = fit_languages(docs.where(~_fold("doc_id", 5, 0)))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", _fold("doc_id", 5, 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, by way of a new ledger: counts by kind, all places and a digest of the basic ones."""
    found = scan_secrets(read(spark, folder, "documents").select("doc_id", "text"), new_run_dir(spark, "secret-ledger"))
    basic = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, basic),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"), cosine=0.98)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode(), length=4096, end=2)
    return pieces.select("doc_id", "start", "length", ids_checksum("ids", "id_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, with their likeness.

    The edit replaces the last third of the text by the start of the next document, in descending order of id.
    """
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("own", sketch(F.col("text")))
    both = with_next(docs, "doc_id", {"next_text": "text", "next_own": "own"}).withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring("next_text", F.lit(1), third))
    both = both.withColumn("edited", edited).withColumn("edited_own", sketch(F.col("edited")))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), packed(F.col("own")).alias("fingerprint"),
        packed(F.col("edited_own")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("edited_own")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    found = extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of every document against the benchmark texts, with the rank of those drawn: one in twenty."""
    drawn = resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=5, least_words=20, seed=42)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 closest phrases of every language, of those that occur a hundred times."""
    return collocations(read(spark, folder, "documents"), least=100, top=2000)
