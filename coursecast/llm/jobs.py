"""Jobs that run each corpus operator on a folder of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.archive import Archive
from coursecast.llm.decontamination import DecontaminationConfig
from coursecast.llm.line_dedup import remove_similar_lines
from coursecast.llm.mixing import Mix, SizedCorpus
from coursecast.llm.near_dedup import NearDedupConfig
from coursecast.llm.quality_classifier import QualityModel
from coursecast.llm.quality_rules import QualityRules
from coursecast.llm.tables import read_corpus_table
from coursecast.llm.token_counts import length_histogram
from coursecast.llm.tokenizing import Tokenizer
from coursecast.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from coursecast.operators.ordering import with_row_index
from coursecast.session import work_folder
from coursecast.sources.tables import create_small_table

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from quality model training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model on the labels in ``data_dir``, excluding the holdout set."""
    return QualityModel.fit(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def mix_by_rotating_weights(docs: DataFrame) -> Mix:
    """Build a mix the size of the corpus. Source weights cycle through 1, 2, 3 in name order, with nulls last."""
    corpus = SizedCorpus.of(docs)
    ranked = with_row_index(
        corpus.sources.select("source"), [F.asc_nulls_last("source")]
    )
    return corpus.mix(ranked.selectExpr("source", "position % 3 + 1 AS weight"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and return each page's metadata from its reconstructed record."""
    archive = Archive.of_pages(
        read_corpus_table(spark, data_dir, "pages"), work_folder(spark, "web-archive")
    )
    return archive.pages().drop("html")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    return remove_similar_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix of all sources."""
    return mix_by_rotating_weights(_read_documents(spark, data_dir)).taken()


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of tokenized document lengths, with the tokens retained when each length is used as the limit."""
    return length_histogram(_read_documents(spark, data_dir), Tokenizer.from_file())


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return (
        NearDedupConfig()
        .classify(_read_documents(spark, data_dir))
        .select("doc_id", "class_id", "is_duplicate")
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out from training."""
    docs = _read_documents(spark, data_dir)
    scored = fit_quality_model(docs, data_dir).score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, its text with failing lines removed, and whether it passes the rules."""
    return (
        QualityRules()
        .apply(_read_documents(spark, data_dir).select("doc_id", "text"))
        .drop("text")
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_small_table(
        spark, URL_RULES, dict.fromkeys(("host", "path", "verdict"), "string")
    )
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches."""
    marked = DecontaminationConfig().mark(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return marked.select("doc_id", "contaminated", "matches")
