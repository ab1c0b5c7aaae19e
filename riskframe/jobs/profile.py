"""Profiling job: summary statistics for the application table."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import explode_structs, struct, text
from riskframe.operators.columns import union_all
from riskframe.operators.profile import label_distribution, missing_values, rank_by
from riskframe.schema import APPLICATIONS, LABEL
from riskframe.sources.tables import load_table

logger = logging.getLogger(__name__)

TOP_MISSING = 20


def _profile_structure(df: DataFrame) -> DataFrame:
    type_counts = Counter(data_type for _, data_type in df.dtypes)
    metrics = [
        ("shape", "rows", "row_count"),
        ("shape", "columns", len(df.columns)),
        *(
            ("type", data_type, num_columns)
            for data_type, num_columns in type_counts.items()
        ),
    ]
    return df.selectExpr("count(*) AS row_count").selectExpr(
        explode_structs(
            struct(
                section=text(section),
                item=text(item),
                total=f"bigint({total})",
                share="double(NULL)",
            )
            for section, item, total in metrics
        )
    )


def build_profile_report(df: DataFrame, top_missing: int = TOP_MISSING) -> DataFrame:
    """Report a table's shape, label distribution, most frequently missing columns and data types.

    Returns one row per ``section`` and ``item``, with its ``total``, its ``share`` where applicable
    and its rank within the section.
    """
    sections = [
        _profile_structure(df),
        missing_values(df)
        .filter(f"missing_rank <= {top_missing}")
        .selectExpr(
            "'missing' AS section",
            "column_name AS item",
            "missing_count AS total",
            "missing_share AS share",
        ),
    ]
    if LABEL in df.columns:
        sections.append(
            label_distribution(df, LABEL).selectExpr(
                "'target' AS section",
                f"string(bigint({LABEL})) AS item",
                "total",
                "share",
            )
        )
    else:
        logger.warning(
            "The table has no %s column; leaving out the label balance.", LABEL
        )
    return union_all(sections).selectExpr(
        "*", f"{rank_by('total', 'item', 'section')} AS item_rank"
    )


def profile_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_profile_report` on the application table in ``data_dir``."""
    return build_profile_report(load_table(spark, data_dir, APPLICATIONS))
