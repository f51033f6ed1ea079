"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and a folder with the corpus tables.
Stages are stored as Parquet in the session's checkpoint folder, so a lost executor repeats only the
running stage.  Rows with a null id go in the first stage, as no later one could tell them apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.encoding import tokenizer_path
from shoplens.llm.jobs import WORD_TOKENIZER
from shoplens.llm.line_quality import fit_line_model, keep_good_documents
from shoplens.llm.near_copies import near_copies
from shoplens.llm.packing import pack_documents
from shoplens.llm.repeated_lines import drop_lines, repeated_lines
from shoplens.llm.secrets import mask_secrets


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    model = fit_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_good_documents(docs.where("doc_id is not null"), model)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; a document of which no word is left goes."""
    left = drop_lines(docs, repeated_lines(docs)).withColumn("n_chars", F.length("text").cast("long"))
    return left.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies."""
    first = near_copies(docs).where("id = component_id").select(F.col("id").alias("doc_id"))
    return docs.join(first, "doc_id", "left_semi")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with secrets masked."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents in training sequences."""
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", remove_repeated_lines),
    ("near-copy join", keep_one_copy),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
