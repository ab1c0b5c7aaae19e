"""Turn raw documents into training tokens: clean, deduplicate, decontaminate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and its output
is written to Parquet before the next stage reads it. All but the last preserve the input columns.
Handling of nulls, duplicate rows and empty tables is left to the operators and documented there.
"""

import argparse
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.contamination import drop_contaminated
from riskframe.llm.mixing import mix_sources
from riskframe.llm.near_duplicates import drop_near_duplicates
from riskframe.llm.quality import filter_by_quality
from riskframe.llm.queries import (
    CURRICULUM,
    END_ID,
    TRAINING_TOKENIZER,
    token_store_index,
)
from riskframe.llm.token_store import file_order_keys, write_token_store
from riskframe.llm.tokenizer import Tokenizer, resolve_tokenizer_path
from riskframe.session import build_session
from riskframe.sources.files import ScratchSpace, exists, join_path, scratch_path
from riskframe.sources.tables import load_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or heavily stripped documents."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, in curriculum order."""
    return mix_sources(docs, CURRICULUM)


def pack_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the documents to a token store in file order and return its index."""
    path = path or scratch_path(spark, "token-store")
    tokenizer = Tokenizer.load(spark, resolve_tokenizer_path(TRAINING_TOKENIZER))
    write_token_store(docs, tokenizer, END_ID, path, file_order_keys())
    return token_store_index(spark, path)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_ids", pack_token_ids),
]


def _load_or_compute_stage(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's first successful attempt or compute one, leaving failed attempts in place."""
    for attempt in count(1):
        path = join_path(folder, f"attempt-{attempt}")
        if not exists(spark, path):
            compute().write.parquet(path)
        elif not exists(spark, join_path(path, "_SUCCESS")):
            continue
        return spark.read.parquet(path)


def run(
    spark: SparkSession,
    sf_dir: str,
    path: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, keeping the token store if ``path`` is given.

    With a ``workspace``, stage outputs are checkpointed there and an interrupted run resumes after
    its last completed stage. A workspace is tied to one input dataset; new data needs a new one.
    """
    *document_stages, (_, pack_stage) = STAGES
    docs = load_table(spark, sf_dir, "documents")
    with ScratchSpace(spark, "corpus") as scratch:
        for name, stage in document_stages:
            folder = join_path(workspace or scratch.root, name)
            docs = _load_or_compute_stage(
                spark, folder, partial(stage, spark, docs, sf_dir)
            )
        return pack_stage(spark, docs, sf_dir, path)


def main() -> None:
    """Run the pipeline, verify the token store by decoding it, and show its size."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark tables"
    )
    parser.add_argument(
        "--tokens", required=True, help="new folder for the token store"
    )
    parser.add_argument(
        "--workspace", help="where to keep the stages, so that a run can resume"
    )
    args = parser.parse_args()
    index_df = run(
        build_session("corpus pipeline"), args.data, args.tokens, args.workspace
    )
    index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
