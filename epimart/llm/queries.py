"""Queries that run the corpus operators on a directory of Parquet tables with production settings.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) and ``pages``
(page_id, url, html). Results contain digests instead of texts and token ids, so runs are cheap to
store and compare. Tokenizer files are read from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2

from epimart.llm.bpe import BpeTokenizer, read_ranks
from epimart.llm.exact_dedup import exact_duplicate_groups
from epimart.llm.html_extraction import extract_main_text
from epimart.llm.language_id import fit_language_model, identify_language
from epimart.llm.line_dedup import drop_repeated_lines
from epimart.llm.near_dedup import near_duplicate_groups
from epimart.llm.packing import tokenize_and_split, pack_pieces
from epimart.llm.quality import fit_quality_model, score_quality
from epimart.llm.tasks.superminhash import SimilarityConfig
from epimart.runtime import cores, count_input_splits

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, stored as a file or a directory, from ``data_dir``.

    A small table with few files may have a single row group, which only one task can read, so it is
    repartitioned across all cores. Tables that already have enough parallelism are not shuffled.
    """
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    needs_repartition = count_input_splits(df) <= cores(df) and 2 * len(
        df.inputFiles()
    ) <= cores(df)
    return df.repartition(cores(df)) if needs_repartition else df


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding a fifth of the labels out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical id and size of each document's exact-duplicate group."""
    groups = exact_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), similarity)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents; return line counts and text digests."""
    docs = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer = BpeTokenizer(
        spark, read_ranks(_get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))
    )
    round_trip = tokenizer.round_trip(col("text"))
    return read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(round_trip["ids"]) / 4).cast("long").alias("n_tokens"),
        sha2(round_trip["ids"], 256).alias("ids_sha256"),
        sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with their CRC-32 checksum."""
    path = _get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_split(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _get_tokenizer_path(filename: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
