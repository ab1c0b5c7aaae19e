"""The feature jobs: build the feature table, and refresh it after a delivery."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import MissingInputError
from riskframe.features.cohorts import filter_tables_to_cohort
from riskframe.features.refresh import (
    UNCHANGED,
    find_changed_applicants,
    recompute_features,
)
from riskframe.features.store import (
    choose_bucket_count,
    carried_over,
    read_feature_table,
    get_refreshes_table,
    store_feature_table,
)
from riskframe.features.table import build_features
from riskframe.operators.encoding import MAX_CATEGORIES
from riskframe.operators.joins import Cohort
from riskframe.operators.sampling import SEED, sample_exact
from riskframe.schema import APPLICANT_ID, APPLICATIONS, HISTORY_TABLES
from riskframe.sources.files import materialize
from riskframe.sources.tables import Tables, load_sources

QUICK_SAMPLE_SIZE = 10_000


def _build_and_store(tables: Tables, output: str, max_categories: int) -> DataFrame:
    features = build_features(tables, max_categories)
    num_buckets = choose_bucket_count(
        features.sparkSession, tables[APPLICATIONS].count()
    )
    return store_feature_table(features, output, num_buckets)


def write_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str,
    history_tables: Iterable[str] = HISTORY_TABLES,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Build the feature table of a data folder, store it at ``output`` and return it as stored.

    Only the listed ``history`` tables are looked for.
    """
    return _build_and_store(
        load_sources(spark, data_dir, history_tables), output, max_categories
    )


def write_sampled_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str,
    size: int = QUICK_SAMPLE_SIZE,
    seed: int = SEED,
    max_categories: int = MAX_CATEGORIES,
) -> tuple[DataFrame, int]:
    """Quick mode: the feature table of a repeatable sample of applicants, and the number drawn.

    History is cut down to the sample before it is aggregated. Ineligible applicants are dropped
    after the draw, so the table may have fewer rows than were drawn.
    """
    tables = load_sources(spark, data_dir)
    sampled_ids = sample_exact(
        tables[APPLICATIONS].select(APPLICANT_ID), APPLICANT_ID, size, seed
    )
    cohort = Cohort.of(materialize(sampled_ids, "sample"), APPLICANT_ID)
    return (
        _build_and_store(
            filter_tables_to_cohort(tables, cohort), output, max_categories
        ),
        cohort.size,
    )


def refresh_feature_table(
    spark: SparkSession,
    path: str,
    tables: Tables,
    delivery: Tables,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Upsert the applicants that a delivery touches into the feature table stored at ``path``.

    Only their rows are written, as a new version that counts once it is complete. They are rebuilt
    from their whole history, so the result equals a full build and a repeat changes no value.

    Args:
        spark: The session.
        path: The stored feature table.
        tables: The source tables with the delivery's rows already added.
        delivery: The newly added rows, by table.
        max_categories: The most categories that may be columns.

    Returns:
        The refreshed table with each applicant's ``change_kind``, which is not stored.
    """
    if not delivery:
        raise MissingInputError("The delivery holds none of the source tables.")
    existing = read_feature_table(spark, path)
    changes = materialize(find_changed_applicants(tables, delivery), "changes")
    cohort = Cohort.of(changes, APPLICANT_ID)
    updates = recompute_features(existing.schema, tables, cohort, max_categories)
    # Fail before writing anything if the existing rows are incompatible with the new schema.
    carried_over(existing, updates.schema)
    refreshes = get_refreshes_table(path)
    refreshes.upsert(
        updates, refreshes.next_version(spark), choose_bucket_count(spark, cohort.size)
    )
    refreshed = read_feature_table(spark, path).join(changes, APPLICANT_ID, "left")
    return refreshed.fillna({"change_kind": UNCHANGED})
