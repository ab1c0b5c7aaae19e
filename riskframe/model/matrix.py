"""Feature encoding for tree learners: finite values, with a sentinel for missing ones."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import INFINITY
from riskframe.model.manifest import Manifest
from riskframe.schema import APPLICANT_ID, IS_LABELLED, LABEL

VECTOR_COL = "feature_vector"

# Values are clamped to +/-MAX_FEATURE_VALUE. The sentinel is below that range, so a single split
# can isolate missing values.
MAX_FEATURE_VALUE = 1e29
MISSING_SENTINEL = -1e30


def coded(values_expr: str) -> str:
    """Build a SQL expression that clamps array values and fills missing ones with the sentinel."""
    clamped = f"greatest(least(value, {MAX_FEATURE_VALUE}D), {-MAX_FEATURE_VALUE}D)"
    return f"transform({values_expr}, value -> if(value <= {INFINITY}, {clamped}, {MISSING_SENTINEL}D))"


def encode_matrix(values: np.ndarray) -> np.ndarray:
    """Apply the :func:`coded` encoding in NumPy within a task, treating NaN as missing."""
    return np.fmax(
        np.clip(values, -MAX_FEATURE_VALUE, MAX_FEATURE_VALUE), MISSING_SENTINEL
    )


def to_feature_vector(encoded_expr: str) -> Column:
    """Convert an array encoded by :func:`coded` to the model's input vector."""
    return array_to_vector(F.expr(encoded_expr)).alias(VECTOR_COL)


def training_matrix(features: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each labelled applicant's encoded features, with missing and infinite value counts."""
    return (
        features.filter(IS_LABELLED)
        .selectExpr(APPLICANT_ID, LABEL, f"{manifest.values_in(features)} AS raw")
        .selectExpr(
            APPLICANT_ID,
            LABEL,
            f"{coded('raw')} AS features",
            "size(raw) AS feature_count",
            "size(filter(raw, value -> value IS NULL)) AS missing_count",
            f"size(filter(raw, value -> abs(value) = {INFINITY})) AS infinite_count",
        )
    )
