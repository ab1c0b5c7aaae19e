"""Token counts cached by content digest, so duplicates and later runs skip tokenization.

The cache is an append-only Parquet table of (digest, n_tokens), partitioned by the tokenizer's
version digest. A count is a pure function of the two digests, so duplicate entries from reruns or
concurrent runs are identical and harmless.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.copies import digests, deduplicate_by_digest, lookup_texts
from riskframe.llm.joins import join_lookup
from riskframe.llm.tokenizer import Tokenizer
from riskframe.llm.workers import map_texts
from riskframe.sources.files import ScratchSpace, join_path, make_folder, materialize

_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens long"


def _compute_token_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        return {
            "digest": batch["digest"],
            "n_tokens": tokenizer.encoder().count(batch["text"]),
        }

    return map_texts(texts.select("digest", "text"), count_batch, _CACHE_ENTRY_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_path: str) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for each row, caching new counts.

    Normalization never changes the token count: null becomes the empty string, and invalid UTF-8
    bytes become replacement characters. Texts are compared by digest only, and each distinct cache
    miss is tokenized once, without truncation.

    Empty text has no tokens. Duplicate rows and null ids each produce an output row, and other
    columns are ignored. Empty input produces empty output.
    """
    spark = docs.sparkSession
    partition_path = join_path(cache_path, f"tokenizer_version={tokenizer.version}")
    make_folder(spark, partition_path)

    def read_cache() -> DataFrame:
        return spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(partition_path)

    doc_digests = materialize(digests(docs), "digests")
    with ScratchSpace(spark, "token-counts") as scratch:
        unique_digests = scratch.table(deduplicate_by_digest(doc_digests))
        misses = scratch.table(unique_digests.join(read_cache(), "digest", "left_anti"))
        if not misses.isEmpty():
            _compute_token_counts(lookup_texts(docs, misses), tokenizer).write.parquet(
                partition_path, "append"
            )
        counts = unique_digests.join(read_cache(), "digest").groupBy("digest", "copies")
        counts = materialize(
            counts.agg(F.max("n_tokens").alias("n_tokens")), "token-counts"
        )
    doc_counts = join_lookup(
        doc_digests, counts, "digest", weight="copies", spread="doc_id"
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")
