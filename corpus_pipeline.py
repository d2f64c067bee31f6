"""Prepare a training corpus: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept and decides which
of them, and which of their lines, go on. ``run`` writes the result of every
stage as Parquet to the shared checkpoint folder and reads it back, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import find_items
from marquee.llm.language_id import UNDETERMINED, identify, train
from marquee.llm.line_dedup import deduplicate_lines
from marquee.llm.near_dedup import near_duplicates
from marquee.llm.packing import pack_documents
from marquee.llm.queries import tokenizer_file
from marquee.llm.storage import Scratch
from marquee.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and texts without letters, and label documents that have no language yet.

    Without any label to learn from, the others stay unlabelled.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = identify(docs, model, keep_columns=True).where(F.col("lang_pred") != UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score", "spans")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that came earlier, and drop documents of which nothing is left."""
    cut = deduplicate_lines(docs)
    left = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")).drop("removed_lines")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return docs.join(find_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every remaining document in training sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{number}")
        scratch.release(f"stage-{number - 1}")
    return docs
