"""Corpus pipeline: language ID, deduplication, decontamination, PII redaction and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, decontamination, jaccard_join, language, pii
from tallyhouse.llm.corpus import (
    WORD_BPE,
    read_benchmark,
    read_documents,
    resolve_tokenizer_path,
)
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.sources.tables import materialize, ensure_min_parallelism


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages.

    Language models are fitted on the labeled rows. If no rows are labeled, every document that
    contains a letter is kept.
    """
    return language.filter_identified_languages(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document id in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII span with its entity type and recompute ``n_chars``."""
    redacted = pii.redact(docs, pii.fit_span_classifier(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` per document. Null text has no tokens."""
    encoded = bpe.encode(docs, Vocabulary.load(resolve_tokenizer_path(WORD_BPE)))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, ensure_min_parallelism(docs), sf_dir), name)
    return docs
