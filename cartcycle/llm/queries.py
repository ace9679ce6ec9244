"""Each operator applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcycle.llm import (
    alignment, decontamination, language_id, near_duplicates, packing, page_text, personal_data, prefix_trie, quality, secret_scan, token_files, toxicity, vector_search,
)
from cartcycle.session import run_dir
from cartcycle.sources.tables import load_table


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer's definition, from ``folder`` or the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in training sequences of 2,048 tokens, one row a piece."""
    docs = load_table(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_json("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document to files, and list the documents found in them."""
    path = run_dir(spark, "token_files")
    docs = load_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, tokenizer_json("byte_bpe_50k.json"), end_id=0, path=path)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id among its near duplicates."""
    found = near_duplicates.near_duplicates(load_table(spark, tables_dir, "documents"), shingle=4, most_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify_languages(docs, usable=~held_out())
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def held_out() -> Column:
    """A fixed quarter of the documents, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item found in a document, one row a pair."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.mark_benchmark_items(docs, load_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("benchmark_items"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn for their likeness to good, harmless ones.

    The share drawn is that of harmless documents among the labelled, of which those of low quality count half.
    """
    labels = load_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    share = labels.agg(F.avg((1 - F.col("toxic")) * (1 + F.col("quality")) / 2)).first()[0] or 0.0
    good = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("wanted"))
    return quality.resample(load_table(spark, tables_dir, "documents"), good, share)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that would still give it away."""
    found = personal_data.sanitise(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *span_digest(personal_data.KINDS))


def span_digest(kinds: tuple[str, ...]) -> list[Column]:
    """Counts, a checksum and a listing of the spans in the column ``spans``; only ``kinds`` enter the first two."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind.isin(*kinds))
    return [*map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")]


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    found = secret_scan.scan_secrets(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *span_digest(secret_scan.KINDS))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector, among all others."""
    vectors = load_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    index = vector_search.build_index(vectors)
    return vector_search.search(index, vectors.where("vec_id % 50 = 0"), k=5)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = page_text.extract_main_text(load_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labelled ones."""
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    found = toxicity.score_toxicity(docs.select("doc_id", "text"), labels, usable=~held)
    return found.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    pieces = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    found = alignment.align_tokens(load_table(spark, tables_dir, "documents"), tokenizer_json("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct beginning of the conversations."""
    return prefix_trie.prefix_trie(prefix_trie.conversation_paths(load_table(spark, tables_dir, "conversations")))
