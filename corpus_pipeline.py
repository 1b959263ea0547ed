"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory of input tables.
The two classifiers are trained on the labelled documents in that directory. All stages but the last
only filter rows and preserve the input schema; an empty input gives an empty output.

    spark-submit corpus_pipeline.py <folder of tables> <folder for the stages' results>
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from epimart.llm.exact_dedup import drop_exact_duplicates
from epimart.llm.language_id import fit_language_model, filter_by_language
from epimart.llm.near_dedup import drop_near_duplicates
from epimart.llm.quality import fit_quality_model, filter_by_quality
from epimart.llm.queries import packing_manifest, read_table
from epimart.llm.tasks.superminhash import SimilarityConfig
from epimart.runtime import build_session, new_scratch_dir
from epimart.storage.files import Folder


def language_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or fits no mix of up to two languages."""
    return filter_by_language(
        docs, fit_language_model(read_table(spark, sf_dir, "documents"))
    )


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3; null or empty text is scored by intercept."""
    training_dfs = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return filter_by_quality(docs, fit_quality_model(*training_dfs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity, keeping each cluster's smallest id."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every document and return the position of each chunk in 1024-token sequences."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", language_filter),
    ("quality", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Output goes to ``work_dir``, by default a new directory under the session's shared scratch
    directory. Rerunning with the same ``work_dir`` resumes after the last completed stage.
    """
    output_dir = Folder(spark, work_dir or new_scratch_dir(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_dir.exists(name):
            temp_name = output_dir.draft()
            stage(spark, docs, sf_dir).write.parquet(output_dir.path(temp_name))
            output_dir.swap_in(temp_name, name)
        docs = spark.read.parquet(output_dir.path(name))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
