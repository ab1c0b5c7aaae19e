"""Predefined queries that run each operator on a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.contamination import find_contamination
from riskframe.llm.joins import filter_by_keys
from riskframe.llm.language import fit_languages, identify_languages
from riskframe.llm.mixing import Curriculum, Schedule, plan_mix, word_count
from riskframe.llm.near_duplicates import find_near_duplicate_components
from riskframe.llm.personal_data import (
    BASE_PII_KINDS,
    find_personal_data,
    redact_personal_data,
)
from riskframe.llm.prefixes import Similarity
from riskframe.llm.quality import assess_quality
from riskframe.llm.token_counts import count_tokens
from riskframe.llm.token_store import read_token_store, write_token_store
from riskframe.llm.tokenizer import Tokenizer, resolve_tokenizer_path
from riskframe.llm.toxicity import fit_toxicity, score_toxicity
from riskframe.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from riskframe.sources.files import materialize, scratch_path, get_size_bytes
from riskframe.sources.tables import load_table, table_path

TOXICITY_THRESHOLD = 0.7
NEAR_DUPLICATE_SIMILARITY = Similarity(width=3, percent=90)
SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# Mean weights 5, 2 and 1: large sources ramp down over training while scarce ones ramp up.
SCHEDULES = (Schedule.ramp(6, 4), Schedule.ramp(1.5, 2.5), Schedule.ramp(0.5, 1.5))
CURRICULUM = Curriculum(SCHEDULES, budget=1.5, max_epochs=2)

# Minimum input split size that Spark uses when reading a file.
_SPLIT_BYTES = 4 << 20


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table, repartitioning if it has too few input splits for the cores."""
    docs = load_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    n_splits = get_size_bytes(spark, table_path(data_dir, "documents")) / _SPLIT_BYTES
    return docs.repartition(n_cores, "doc_id") if 2 * n_splits <= n_cores else docs


def _in_fold(fold_index: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold_index)


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for email, IP, card and phone."""
    pii_spans = find_personal_data(_read_documents(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with each PII span replaced by a placeholder tag."""
    return redact_personal_data(_read_documents(spark, data_dir))


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents from training.

    The labels supply the confirmed positives and the class prior; all training text serves as the
    unlabelled set. The model is saved to ``model_dir`` if given.
    """
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    labels = load_table(spark, data_dir, "labels").filter(~held_out)
    train_docs = docs.filter(~held_out)
    (prior,) = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()
    toxic_docs = filter_by_keys(train_docs, labels.filter("toxic = 1"), F.col("doc_id"))
    model = fit_toxicity(toxic_docs, train_docs, prior or 0.0)
    if model_dir:
        model.save(spark, model_dir)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and matching site rule, and whether it is allowed."""
    classified = classify_urls(load_table(spark, data_dir, "pages"), SITE_RULES)
    return classified.withColumns(
        {name: F.array_join(name, ",") for name in ("strict_terms", "soft_terms")}
    )


def token_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, caching token counts in ``output_dir``."""
    tokenizer = Tokenizer.load(spark, resolve_tokenizer_path(COUNTING_TOKENIZER))
    docs = _read_documents(spark, data_dir)
    counts = count_tokens(
        docs, tokenizer, output_dir or scratch_path(spark, "token-cache")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def language_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    The model is saved to ``model_dir`` if given.
    """
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = fit_languages(docs.filter(~held_out))
    if model_dir:
        model.save(spark, model_dir)
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document with benchmark items whose five-word shingles it covers by 80% or more."""
    return find_contamination(
        _read_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )


def token_store_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token store and return each document's offset, length and token id checksum."""
    decoded = read_token_store(spark, path)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store in ``doc_id`` order, then read back its index."""
    path = output_dir or scratch_path(spark, "token-store")
    tokenizer = Tokenizer.load(spark, resolve_tokenizer_path(TRAINING_TOKENIZER))
    write_token_store(_read_documents(spark, data_dir), tokenizer, END_ID, path)
    return token_store_index(spark, path)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 90% Jaccard on three-word shingles."""
    return find_near_duplicate_components(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and position range, ordered by first position."""
    docs = _read_documents(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    plan = plan_mix(sizes, CURRICULUM, F.col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    )
    return plan.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and boilerplate counts with its quality flags."""
    return assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )
