"""Jobs that run the corpus operators on a source folder's tables with production settings.

Table `t` is stored as the Parquet file or directory `t.parquet` in the source folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.llm.chat_layouts import group_turns
from starwake.llm.chat_template import format_chats
from starwake.llm.decontamination import measure_contamination
from starwake.llm.fingerprints import with_fingerprints
from starwake.llm.folds import in_fold
from starwake.llm.html_extraction import extract_main_text
from starwake.llm.jaccard_join import jaccard_join
from starwake.llm.lm_scoring import fit_language_model, score_documents
from starwake.llm.mixing import MixtureLevel, sample_mixture
from starwake.llm.quality import score_quality
from starwake.llm.substring_dedup import cut_duplicate_passages
from starwake.llm.text_cnn import TextCnn
from starwake.llm.toxicity import fit_toxicity, classify_toxicity

# The (fold, num_folds) that each model holds out from training for evaluation.
TOXICITY_HELD_OUT = (2, 4)
QUALITY_HELD_OUT = (0, 5)
LANGUAGE_MODEL_HELD_OUT = (1, 5)
DECISION_THRESHOLD = 0.3

# Training mixture configuration. Sources not listed under a domain default to general web text,
# and sources within a language are weighted equally.
SOURCES_BY_DOMAIN = {
    "reference": ("src10", "src11", "src12", "src13", "src14"),
    "forums": ("src15", "src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "reference": 0.3, "forums": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a source folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_table(spark, source, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's 5-word shingle count and its component at Jaccard threshold 0.75."""
    members = jaccard_join(read_table(spark, source, "documents")).members
    return members.select("doc_id", "n_shingles", "component_id", "keep")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that match benchmark text and hash the matched item ids."""
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's fingerprint, which is independent of paragraph order."""
    return with_fingerprints(read_table(spark, source, "documents")).select(
        "doc_id", "fingerprint"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity and apply both the global and per-language thresholds."""
    classified = classify_toxicity(
        read_table(spark, source, "documents"), *toxicity_model(spark, source)
    )
    return classified.select(
        *_prediction_columns(TOXICITY_HELD_OUT), "threshold", "rejected"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a model trained on positively labelled documents."""
    train_labels = read_table(spark, source, "labels").filter(
        ~in_fold(*QUALITY_HELD_OUT)
    )
    positive_labels = train_labels.filter(F.col("quality").cast("int") == 1)
    scores = score_quality(read_table(spark, source, "documents"), positive_labels)
    return scores.select(*_prediction_columns(QUALITY_HELD_OUT))


def training_mix(spark: SparkSession, source: str) -> DataFrame:
    """Sample the `recipe` mixture, using the corpus size as the token budget.

    Returns one row per sampled occurrence of a document.
    """
    return sample_mixture(read_table(spark, source, "documents"), recipe())


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as training text with a loss mask.

    Long conversations are split into parts that concatenate to the full text.
    """
    records = group_turns(read_table(spark, source, "conversations"))
    chats = format_chats(records.withColumn("record", F.struct("turns")))
    return chats.select("conv_id", "part", "formatted", "loss_spans")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's likelihood under a context tree model and a unigram baseline."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HELD_OUT)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def deduplicated_texts(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduplicated = cut_duplicate_passages(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("has_repeats", F.col("n_removed") > 0)


def toxicity_model(spark: SparkSession, source: str) -> tuple[TextCnn, DataFrame]:
    """Train the toxicity model on labelled documents and return it with the training labels."""
    train_labels = read_table(spark, source, "labels").filter(
        ~in_fold(*TOXICITY_HELD_OUT)
    )
    return (
        fit_toxicity(read_table(spark, source, "documents"), train_labels),
        train_labels,
    )


def recipe() -> list[MixtureLevel]:
    """Build the mixture hierarchy of domains, languages and sources with its target weights."""
    domain = F.lit("web")
    for name, sources in SOURCES_BY_DOMAIN.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def _prediction_columns(held_out_fold: tuple[int, int]) -> list[Column | str]:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return [
        "doc_id",
        in_fold(*held_out_fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
