"""Training-data jobs over the document and embedding tables.

Each function takes ``(spark, data_dir)``, reads whole tables and returns one row for
each document or vector. Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names, unless a folder is passed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import (centroid_clustering, embedding_dedup, filter_audit, html_extraction, language_id, line_dedup,
                          line_labelling, mixing, piece_codec, secret_scan, simhash, token_counts, token_files)
from gridmart.llm.components import written
from gridmart.llm.text_measures import text_measures
from gridmart.session import fresh_dir

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def line_field(spark: SparkSession, docs: DataFrame, data_dir: str) -> line_labelling.LineField:
    return line_labelling.train_line_field(docs, _table(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether its lines make it worth keeping."""
    docs = _table(spark, data_dir, "documents")
    verdict = line_labelling.quality(F.col("text"), line_field(spark, docs, data_dir))
    return docs.select("doc_id", verdict.alias("v")).select("doc_id", "v.*")


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digests of each document's ids, and the digest of the text decoded from them."""
    model = piece_codec.read_model(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", piece_codec.piece_digests(F.col("text"), model).alias("p")).select("doc_id", "p.*")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    model = piece_codec.read_model(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    counted = _table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token-id files and return each document's place in them, as read back."""
    with open(tokenizer_file(WORD_TOKENIZER, tokenizer_dir), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    out = fresh_dir(spark, "token-files")
    parts = token_files.write_token_files(docs, out, tokenizer, END_ID)
    return token_files.read_token_digests(spark, out, token_files.token_index(parts))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many sites share, and how many lines each lost."""
    cleaned = line_dedup.remove_boilerplate(_table(spark, data_dir, "documents"))
    return cleaned.select("row.doc_id", "n_removed", F.col("clean").alias("text"))


def shared_line_removal(spark: SparkSession, data_dir: str, min_sources: int = line_dedup.MIN_SITES) -> DataFrame:
    """Documents without any line that documents of ``min_sources`` or more sources carry."""
    cleaned = line_dedup.remove_shared_lines(_table(spark, data_dir, "documents"), min_sources)
    return cleaned.select("row.doc_id", F.col("clean").alias("text"), F.col("n_removed").alias("lines_removed"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and its group of near-duplicates, named by the smallest id."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of the basic kinds, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    basic = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, basic),
                        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of each vector; the vector with a group's smallest id is kept."""
    groups = embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.93)
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document, its source's size and target, and the words that the mix takes of it."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from those that are not held out."""
    docs = _table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    codes = language_id.train_codes(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", language_id.language(F.col("text"), codes).alias("l"))
            .select("doc_id", "held_out", "l.*"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each vector with 64 components, its distance from the centroid, and how tight the clusters are."""
    found = centroid_clustering.cluster_vectors(_table(spark, data_dir, "embeddings"), k=40, size=64, rounds=5)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        centroid_clustering.centroid_digest(F.col("centroid")).alias("centroid_sha256"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page, without menus, adverts and other page furniture."""
    pages = _table(spark, data_dir, "pages")
    text = html_extraction.extracted_text(F.col("html"), html_extraction.train_page_weights(pages))
    return (pages.select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


#: The audited filters: too short, repetitive, shouting, with symbols, and copied from an earlier document.
FILTERS = "ABCDE"


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes in every order of applying them, for each language."""
    counted = _table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
        text_measures(F.col("text")).alias("m"))
    docs = written(counted, "text-measures")
    labels = _table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    failures = {
        "A": F.col("m.n_words") < 100,
        "B": 100 * F.col("m.n_distinct") < 80 * F.col("m.n_words"),
        "C": 100 * F.col("m.n_capitals") > 10 * F.col("m.n_chars"),
        "D": F.col("m.n_symbols") > 0,
        "E": F.col("is_copy"),
    }
    rows = (filter_audit.copies_of_earlier(docs, "doc_id", "digest")
            .join(labels, F.col("doc_id") == F.col("labelled"), "left")
            .withColumn("failed", filter_audit.failed_set(failures)))
    return filter_audit.audit_filters(rows, FILTERS)
