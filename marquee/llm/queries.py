"""Each operation applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import find_items
from marquee.llm.language_id import predict_documents
from marquee.llm.line_dedup import deduplicate_lines
from marquee.llm.near_dedup import near_duplicates
from marquee.llm.ngram_model import score_documents
from marquee.llm.packing import pack_documents
from marquee.llm.passage_dedup import remove_repeated_passages
from marquee.llm.substring_dedup import remove_repeated_bytes
from marquee.llm.top_k import top_k
from marquee.llm.url_filter import judge_urls
from marquee.llm.warc import archive_and_read
from marquee.sources.tables import Tables

TOKENIZER = "word_bpe_49k.json"

#: Host, start of the path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def tokenizer_file() -> str:
    """The default tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; four fifths of the labels train the model."""
    return predict_documents(Tables(spark, folder).documents)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return pack_documents(Tables(spark, folder).documents, tokenizer_file())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return archive_and_read(Tables(spark, folder).pages)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    return top_k(Tables(spark, folder).embeddings, F.col("vec_id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the items."""
    tables = Tables(spark, folder)
    return find_items(tables.documents, tables.benchmark)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-identical documents that each document belongs to, by pairs of words."""
    return near_duplicates(Tables(spark, folder).documents, shingle_words=2)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document already has."""
    return deduplicate_lines(Tables(spark, folder).documents)


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur twice."""
    return remove_repeated_bytes(Tables(spark, folder).documents, with_kept=False)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones."""
    return remove_repeated_passages(Tables(spark, folder).documents, with_kept=False)


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    return score_documents(Tables(spark, folder).documents)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the rule list and what it teaches about other URLs."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(Tables(spark, folder).pages, rules)
