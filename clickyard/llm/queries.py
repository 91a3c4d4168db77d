"""The operators of this package over stored tables: each query takes (spark, data_dir).

The tables are ``documents`` (doc_id, text, ...), ``benchmark`` (item_id, text)
and ``labels`` (doc_id, quality), one Parquet table each.  Long results come as
digests: places as ``kind:start:end`` joined by commas, texts and ids as SHA-256.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.llm import contamination, licences, near_duplicates, personal_data, phrases, quality, repeated_lines
from clickyard.llm import collocations, likelihood, secret_scan, tokens, wavelet
from clickyard.llm.spans import joined
from clickyard.llm.tables import read
from clickyard.session import new_work_dir

GOOD = 0.7  # documents that score less are rejected
END_ID = 2


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _span_columns(spans: str, base: tuple[str, ...]) -> list[Column]:
    counts = [F.expr(f"size(filter({spans}, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in base]
    listed = ", ".join(f"'{kind}'" for kind in base)
    return [*counts, F.sha2(F.expr(joined(spans, f"s.kind IN ({listed})")), 256).alias("base_sha256"),
            F.expr(joined(spans)).alias("spans")]


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document, with counts of the main kinds and the highest score."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return found.select("doc_id", *_span_columns("personal_data", personal_data.BASE),
                        F.array_max(F.transform("personal_data", lambda s: s["score"])).alias("top_score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, whole or edited, with score and place."""
    return contamination.find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document; equal texts are scanned once."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"),
                                     new_work_dir(spark, "secret-ledger"))
    return found.select("doc_id", *_span_columns("secrets", secret_scan.BASE))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document is in, by two-word shingles."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), size=2)


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents and half-edited copies, and how alike they are."""
    return phrases.compare_with_edits(read(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to searchable shards and read them back: place, number and checksum by document."""
    path = new_work_dir(spark, "token-shards")
    wavelet.write_shards(read(spark, data_dir, "documents"), path, tokenizer_file(), END_ID)
    return wavelet.read_documents(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and how many these were."""
    return repeated_lines.remove_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    made = tokens.encode(read(spark, data_dir, "documents"), tokenizer_file(), decoded=True, keep=["doc_id"])
    return made.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their ids, is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def learnt_quality(docs: DataFrame, data_dir: str) -> Column:
    return quality.learn(docs, read(docs.sparkSession, data_dir, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from rules learnt on labelled ones."""
    docs = read(spark, data_dir, "documents")
    scored = quality.with_statistics(docs.select("doc_id", "text")).select("doc_id", learnt_quality(docs, data_dir).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return licences.find_licences(read(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a byte model and word frequencies of four fifths of all, picked by a checksum of the id."""
    kept_back = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = likelihood.text_likelihoods(read(spark, data_dir, "documents"), ~kept_back)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two to four words of every language."""
    return collocations.collocations(read(spark, data_dir, "documents"))
