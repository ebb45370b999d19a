"""Join helpers: null-safe keys and label lookups.

Which side is broadcast is left to the planner, which knows sizes in bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    coalesce_keys: bool = False,
) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL.

    The result carries each key once: the left value, or for full joins the
    first non-null of both sides when ``coalesce_keys`` is set.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    for k in keys:
        if coalesce_keys:
            joined = joined.withColumn(k, F.coalesce(left[k], renamed[f"__r_{k}"]))
        joined = joined.drop(renamed[f"__r_{k}"])
    return joined


def label_lookup(labels: DataFrame, namespace: str) -> DataFrame:
    """``(code, label)`` pairs of one dictionary namespace."""
    return labels.where(F.col("namespace") == namespace).select("code", "label")


def apply_labels(
    df: DataFrame,
    labels: DataFrame,
    namespace: str,
    code_col: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the code's label, or the code itself when unlabelled.

    Renaming is simultaneous: a label that equals another code is not looked
    up again.
    """
    lookup = label_lookup(labels, namespace).withColumnRenamed("code", "__code")
    return (
        df.join(lookup, df[code_col] == lookup["__code"], "left")
        .withColumn(out_col, F.coalesce(F.col("label"), F.col(code_col)))
        .drop("__code", "label")
    )
