"""Ready-made jobs over a folder of corpus tables.

Each job takes a session and the folder that holds ``documents``, ``labels`` or ``embeddings`` as
Parquet, and applies one operator to the whole table.  Tokenizer files come from the folder in the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.encoding import encoding_digests, tokenizer_path
from shoplens.llm.language_model import score_texts
from shoplens.llm.line_quality import fit_line_model, judge_documents
from shoplens.llm.mixing import mix_sources
from shoplens.llm.near_copies import near_copies
from shoplens.llm.near_vectors import near_vectors
from shoplens.llm.packing import pack_documents
from shoplens.llm.repeated_lines import repeated_lines
from shoplens.llm.repeated_passages import repeated_passages
from shoplens.llm.secrets import secret_report
from shoplens.llm.target_sampling import draw_like_target
from shoplens.llm.toxicity import fit_index, score_toxicity
from shoplens.llm.vector_codes import encode_vectors, fit_codebooks, with_group_error

WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are near-copies of each other."""
    return near_copies(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping, with the counts behind it."""
    texts = _table(spark, folder, "documents")
    return judge_documents(texts, fit_line_model(texts, _table(spark, folder, "labels")))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for evaluation."""
    texts = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    index = fit_index(texts, _table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(texts, index)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours")


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat an earlier line of the corpus."""
    return repeated_lines(_table(spark, folder, "documents")).withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share."""
    return repeated_passages(_table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a language model of the corpus."""
    return score_texts(_table(spark, folder, "documents"))


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded documents."""
    return encoding_digests(_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that nearly coincide."""
    return near_vectors(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER))


def report_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(_table(spark, folder, "documents"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as four bytes, with its error and that of its label."""
    vectors = _table(spark, folder, "embeddings")
    books = fit_codebooks(vectors)
    coded = with_group_error(encode_vectors(vectors, books).drop("embedding"), "label", "label_error")
    numbers = "" if books is None else ",".join(map(str, books.ravel().tolist()))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    digest = F.lit(hashlib.sha256(numbers.encode()).hexdigest())
    return coded.select("vec_id", code.alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of one and a half times the corpus in which sources weigh 3, 1 and 2 in turn and repeat twice at most."""
    mix = mix_sources(_table(spark, folder, "documents"), [3, 1, 2], share=1.5, most_epochs=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def draw_benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark texts."""
    return draw_like_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
