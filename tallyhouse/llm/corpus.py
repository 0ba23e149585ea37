"""Corpus table readers, fold assignment, and bounded sampling of labelled documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.workers import whole_text
from tallyhouse.sources.tables import read_table, ensure_min_parallelism

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents into at least as many partitions as there are cores."""
    return ensure_min_parallelism(
        read_table(spark, data_dir, "documents", DOCUMENTS_SCHEMA)
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality and toxicity labels, which cover a subset of the documents."""
    return read_table(spark, data_dir, "labels", LABELS_SCHEMA)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not leak into training data."""
    return read_table(spark, data_dir, "benchmark", BENCHMARK_SCHEMA)


def resolve_tokenizer_path(name: str) -> str:
    """Return a vocabulary file's path, resolving relative names against ``TOKENIZER_DIR`` if set."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Deterministically sample the ``text`` and binary ``label`` of at most ``max_docs`` ids.

    Labels other than 0 and 1 are ignored, and an id with both labels counts as 1.
    """
    doc_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
    )
    # Downsample first so the final top-k task does not receive max_docs ids from every partition.
    downsampled = doc_labels.filter(
        F.pmod(F.xxhash64("doc_id"), max(doc_labels.count(), 1)) < 2 * max_docs
    )
    sampled_labels = downsampled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return sample.select(whole_text().alias("text"), F.col("label").cast("int"))
