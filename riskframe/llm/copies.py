"""Exact duplicate detection by digest, which avoids shuffling the texts themselves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.joins import filter_by_keys, join_lookup
from riskframe.llm.workers import select_id_and_text

# Per-row overhead in bytes, excluding the text.
_ROW_BYTES = 64


def _with_digest(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))


def digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, SHA-256 ``digest`` and ``n_bytes``.

    Null text is treated as empty.
    """
    n_bytes = F.octet_length("text").cast("long")
    return _with_digest(docs).select("doc_id", "digest", n_bytes.alias("n_bytes"))


def deduplicate_by_digest(doc_digests: DataFrame) -> DataFrame:
    """Return one row per ``digest`` with its smallest ``doc_id``, ``n_bytes`` and ``copies``."""
    return doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("n_bytes").alias("n_bytes"),
        F.count("*").alias("copies"),
    )


def row_key() -> Column:
    """Return a non-null 64-bit join key hashed from ``doc_id`` and ``digest``."""
    return F.xxhash64("doc_id", "digest")


def lookup_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``digest`` for the documents listed in ``wanted``.

    ``wanted`` should be a materialized table of ids and digests.
    """
    return filter_by_keys(_with_digest(docs), wanted, row_key())


def drop_skewed_duplicates(
    docs: DataFrame, digest_stats: DataFrame, max_bytes: int
) -> DataFrame:
    """Drop duplicates that would skew a shuffle by digest.

    ``digest_stats`` is the materialized output of :func:`deduplicate_by_digest`. The result has the
    same columns as :func:`lookup_texts`.

    If a text's duplicates exceed ``max_bytes``, only its smallest ``doc_id`` is kept. Such texts
    are rare, so unlike full deduplication, this needs no shuffle of its own.
    """
    skewed = digest_stats.filter(
        f"(copies - 1) * (n_bytes + {_ROW_BYTES}) > {max_bytes}"
    )
    first_ids = skewed.selectExpr("digest", "doc_id AS first", "copies")
    joined = join_lookup(
        _with_digest(docs), first_ids, "digest", "copies", "doc_id", how="left"
    )
    return joined.filter("copies IS NULL OR doc_id <=> first").select(
        "doc_id", "text", "digest"
    )
