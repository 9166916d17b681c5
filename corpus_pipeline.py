"""A training corpus from raw documents: five stages, each stored before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questflow.llm import decontamination, language, lines, packing, simhash
from questflow.llm.queries import tokenizer_ranks
from questflow.llm.storage import stored
from questflow.session import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with text in a language; missing and wrong languages are put right."""
    return language.keep_known_languages(docs)


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated lines; those that held nothing else go."""
    kept = lines.deduplicate_lines(docs, count_col="_cut_lines").where("_cut_lines = 0 or text rlike '[\\\\p{L}\\\\p{N}]'")
    sized = {"n_chars": F.when(F.col("_cut_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {}
    return kept.withColumns(sized).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens, laid out in sequences."""
    return packing.packed_documents(docs, tokenizer_ranks())


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", distinct_lines),
    ("near-duplicate documents", distinct_documents),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one makes."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
