"""Corpus pipeline: from raw documents to encoded training documents.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which ``run`` writes
as Parquet below ``spark.checkpoint.dir`` and rereads for the next stage. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import line_dedup, line_labelling, mixing, piece_codec, simhash
from gridmart.llm.components import written
from gridmart.llm.queries import PIECE_MODEL, tokenizer_file, line_field


#: Words that a document needs; short ones are as good as long ones if their lines are.
MIN_WORDS = 10


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    verdict = line_labelling.quality(F.col("text"), line_field(spark, docs, data_dir), min_words=MIN_WORDS)
    return docs.where(verdict["kept"])


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that many sources share."""
    cleaned = line_dedup.remove_boilerplate(docs)
    fields = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return cleaned.select(*(fields.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep one row, that with the smallest id; a null id comes last.

    Rows are told apart by a number of their own, as ids can be missing or repeated.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", F.xxhash64(*docs.columns))
    rows = written(docs.select(F.monotonically_increasing_id().alias("number"), order.alias("order"),
                               F.struct("*").alias("row")), "numbered-documents")
    groups = simhash.near_duplicates(rows.select("number", "row.text"), shingle_words=4, max_bits=4, id_col="number")
    first = (groups.join(rows.select("number", "order"), F.col("id") == F.col("number")).groupBy("component")
             .agg(F.min(F.struct("order", "number"))["number"].alias("number")))
    return rows.join(first, "number", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    mixed = mixing.mix(docs).where("copies > 0")
    copies = mixed.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
    return copies.select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers, and their number."""
    model = piece_codec.read_model(tokenizer_file(PIECE_MODEL, None))
    encoded = docs.select("doc_id", "source", piece_codec.encode_pieces(F.col("text"), model).alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_boilerplate_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
