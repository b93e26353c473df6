"""Named queries that each run a corpus operator over a full table and summarize the result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.chats import format_chats
from skyledger.llm.corpus import (
    Corpus,
    export_tokens,
    is_held_out,
    build_default_mix_config,
)
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.exact_dedup import find_exact_duplicates
from skyledger.llm.jaccard_join import join_similar
from skyledger.llm.licenses import read_rules, scan_licenses
from skyledger.llm.mixing import plan_mix
from skyledger.llm.pii import detect_pii
from skyledger.llm.quality import DEFAULT_MIN_SCORE, score_quality, train_quality_model
from skyledger.llm.suffix_dedup import remove_repeated_strings

# License phrases and PII kinds that are counted separately, regardless of any other detections.
_COMMON_LICENSE_PHRASES = (
    "gnu general public license",
    "apache license",
    "cc by",
    "mit license",
)
_COMMON_PII_KINDS = ("email", "ip", "card", "phone")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the corpus to token files and read back each document's location, length and checksum."""
    return export_tokens(Corpus(spark, sf_dir).documents)


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return removal statistics for each document."""
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_strings(
        Corpus(spark, sf_dir).documents.select("doc_id", "text"), length=200
    ).select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's licenses and locate the four most common, even inside a more specific notice."""
    rules = read_rules()
    base_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(rules)
        if rule.pattern in _COMMON_LICENSE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(Corpus(spark, sf_dir).documents, rules).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], "licenses")).alias("labels"),
        F.col("license_score").alias("score"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default data mix."""
    docs = Corpus(spark, sf_dir).documents
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(docs, build_default_mix_config(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four most common kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detect_pii(Corpus(spark, sf_dir).documents).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COMMON_PII_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*_COMMON_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("pii")).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    corpus = Corpus(spark, sf_dir)
    scored = score_quality(
        corpus.documents, train_quality_model(corpus.documents, corpus.training_labels)
    )
    predicted = (F.col("score") >= DEFAULT_MIN_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, keeping the document with the largest id in each group."""
    return find_exact_duplicates(Corpus(spark, sf_dir).documents, keep="largest")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using Jaccard similarity >= 0.9 on three-word shingles."""
    return join_similar(Corpus(spark, sf_dir).documents, words=3, threshold=0.9)


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format conversations as training text, dropping duplicates and prefixes of other conversations."""
    return format_chats(Corpus(spark, sf_dir).conversations)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and the word-level edit distance of the closest match."""
    corpus = Corpus(spark, sf_dir)
    return find_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
        F.array_min("matches.distance").alias("distance"),
    )
