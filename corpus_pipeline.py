"""From raw documents to a training mix: filter by quality, deduplicate lines and documents, decontaminate, mix.

Each stage takes a Spark session, the previous stage's output, and the directory containing the other input tables.
All stages process full texts of any length, ignore and drop columns outside ``DOCUMENT_COLUMNS`` regardless of name,
and return an empty DataFrame for empty input. Every column is nullable.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.decontamination import DecontaminationConfig
from coursecast.llm.jobs import fit_quality_model, mix_by_rotating_weights
from coursecast.llm.line_dedup import remove_similar_lines
from coursecast.llm.near_dedup import NearDedupConfig
from coursecast.llm.tables import read_corpus_table
from coursecast.session import build_session, shuffle_cleanup, work_folder
from coursecast.sources.folders import fingerprint_files, publish, write_once
from coursecast.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
INPUT_TABLES = ("documents", "labels", "benchmark")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and keep the documents it predicts as good.

    Predictions depend only on the text, so duplicate rows get the same result. Null text is treated as empty. Unless
    the documents include labelled examples of both classes, all get the same score: the smoothed positive label rate.
    """
    return (
        fit_quality_model(docs, sf_dir)
        .score(docs)
        .filter("predicted = 1")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents whose lines were all removed.

    For identical lines, the first occurrence in the document with the lowest id is kept. ``n_chars`` is recomputed for
    modified documents. Rows with a null id or no words pass through unchanged. Duplicate rows are not deduplicated
    against each other.
    """
    deduped_df = remove_similar_lines(docs).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Rows that share an id count as one document and are kept or dropped together. Rows with a null id or no words
    never match other documents.
    """
    return (
        NearDedupConfig()
        .classify(docs)
        .filter("NOT is_duplicate")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Each row's text is checked independently, even if its id is null or duplicated. Null and empty texts are kept.
    """
    flagged_df = DecontaminationConfig().mark(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix as document chunks, to be read in ``slot`` and ``offset`` order.

    Duplicate rows count once. Null is treated as a regular source or id value. Texts with no words produce no chunks.
    """
    return mix_by_rotating_weights(docs).texts(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Stage outputs are published together as a new version of ``output``, which defaults to a new directory under
    ``spark.checkpoint.dir``. An interrupted run resumes after its last completed stage when given the same
    ``output``, unless any file in ``INPUT_TABLES`` has changed.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    fingerprint = (
        " ".join(
            fingerprint_files(spark, table_path(sf_dir, table))
            for table in INPUT_TABLES
        )
        if output
        else None
    )
    with shuffle_cleanup(spark), publish(
        spark, output or work_folder(spark, "corpus"), fingerprint
    ) as version_dir:
        for name, stage in STAGES:
            write_once(
                spark,
                f"{version_dir}/{name}",
                lambda path: stage(spark, docs, sf_dir).write.parquet(path),
            )
            docs = spark.read.parquet(f"{version_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder in which to publish each stage")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)


if __name__ == "__main__":
    main()
