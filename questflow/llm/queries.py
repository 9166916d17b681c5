"""The operators of this package applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questflow.llm import decontamination, language, lines, merkle, neighbours, packing, phrases, sharding, simhash, substrings, toxicity, url_filter, warc
from questflow.session import fresh_path, read_table


def tokenizer_ranks() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return language.document_languages(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    return toxicity.document_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences, with the CRC-32 of each piece's ids."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_ranks())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and read every record back."""
    path = fresh_path(spark, "warc")
    warc.write_archive(read_table(spark, tables_dir, "pages"), path)
    return warc.records(warc.read_archive(spark, path, payload=False))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return neighbours.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items found in documents, with the score and place of the alignment."""
    found = decontamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.drop("text_hash")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of smaller ids."""
    kept = substrings.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that nearly repeat earlier ones."""
    return lines.deduplicate_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "lines_removed", "text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, and what a check of it says after some documents were altered.

    A tree per language, and one over the languages.  Documents whose id has a CRC-32 that 7 divides
    are checked with one character more than they have; all others must verify.
    """
    docs = read_table(spark, tables_dir, "documents")
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))

    def digest(n_chars: Column) -> Column:
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    rows = docs.select(
        F.col("lang").alias("tree"),
        "doc_id",
        digest(F.col("n_chars")).alias("digest"),
        F.when(altered, digest(F.col("n_chars") + 1)).alias("altered"),
    )
    proved = merkle.manifest(rows, "doc_id")
    subroot = merkle.folded(F.coalesce("altered", "digest"), F.col("index"), F.col("siblings"))
    folded = proved.withColumn("folded_root", merkle.folded(subroot, F.col("top_index"), F.col("top_siblings")))
    proof = F.sha2(F.concat_ws("", "siblings", "top_siblings"), 256)
    return folded.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof.alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


# Which pages a crawl may keep: the longest rule that fits a URL decides.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(pages, "url", rules).select("page_id", "host", "path", "rule", "verdict")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
