"""Jobs that run the corpus operators on stored tables, each returning one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    decontamination,
    fingerprints,
    jaccard_join,
    language,
    likelihood,
    pii,
    quality,
    toxicity,
)
from tallyhouse.llm.corpus import (
    BYTE_BPE,
    SENTENCEPIECE_MODEL,
    WORD_BPE,
    in_fold,
    read_benchmark,
    read_documents,
    read_labels,
    resolve_tokenizer_path,
)
from tallyhouse.llm.lattice import Pieces
from tallyhouse.llm.pii_candidates import BASE_KINDS
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.vocabulary import Vocabulary


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Lempel-Ziv phrase fingerprint of each document."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", fingerprints.fingerprint("text").alias("fingerprint"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return jaccard_join.near_duplicate_groups(
        read_documents(spark, data_dir), threshold
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = quality.fit_quality(docs, read_labels(spark, data_dir).filter(~held_out))
    return _build_predictions(docs, held_out, model.assess()["score"], threshold)


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_BPE
) -> DataFrame:
    """Encode and decode each document with BPE, returning digests for comparing runs."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(tokenizer))
    return bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = toxicity.fit_toxicity(docs, read_labels(spark, data_dir).filter(~held_out))
    return _build_predictions(docs, held_out, model.assess()["score"], threshold)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    prediction = language.fit_languages(docs.filter(~held_out)).identify()
    classified = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return classified.select("doc_id", "held_out", "found.*")


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matching items."""
    overlaps = decontamination.find_overlaps(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir), window
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, with counts and a digest of the rule-based matches."""
    docs = read_documents(spark, data_dir)
    detections = docs.select(
        "doc_id", pii.fit_span_classifier(docs).spans().alias("found")
    )
    base_spans = F.filter("found", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def lattice_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer: str = SENTENCEPIECE_MODEL
) -> DataFrame:
    """Compute each document's log probability, holding out 10% of the documents from training."""
    pieces = Pieces.load(resolve_tokenizer_path(tokenizer))
    held_out = in_fold(10, 0)
    return likelihood.score_documents(
        read_documents(spark, data_dir), ~held_out, pieces
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("word_score").alias("base_score"),
        F.col("lattice_score").alias("score"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = BYTE_BPE, limit: int = 512
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over a model's context limit."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(tokenizer))
    counts = count_tokens(read_documents(spark, data_dir), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
