"""Helpers for dropping, rejecting, re-keying and splitting documents in a transform.

These functions flag rows instead of filtering them, so the migration can account for every
document and quarantine rejected rows in the same pass that writes the target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.columns import (
    IS_EMPTY,
    IS_FIRST,
    ID,
    ORIGIN,
    POSITION,
    REJECT_REASON,
    SOURCE,
    body_schema,
    quoted,
)

UNSPLIT_POSITION = -1


def mark_empty(documents: DataFrame, condition: Column) -> DataFrame:
    """Mark results as empty where `condition` is true. Empty results are not written."""
    is_empty = condition.eqNullSafe(True)
    if REJECT_REASON in documents.columns:
        is_empty = F.isnull(REJECT_REASON) & is_empty
    if IS_EMPTY in documents.columns:
        is_empty = F.col(IS_EMPTY) | is_empty
    return documents.withColumn(IS_EMPTY, is_empty)


def reject(documents: DataFrame, reason: Column) -> DataFrame:
    """Mark rows for quarantine where `reason` is not null. An existing reason takes precedence."""
    if IS_EMPTY in documents.columns:
        reason = F.when(~F.col(IS_EMPTY), reason)
    if REJECT_REASON in documents.columns:
        reason = F.coalesce(REJECT_REASON, reason)
    return documents.withColumn(REJECT_REASON, reason)


def rekey(documents: DataFrame, new_id: Column) -> DataFrame:
    """Assign each result a new id, rejecting rows where it is null."""
    if ORIGIN not in documents.columns:
        documents = documents.withColumns(
            {ORIGIN: F.col(ID), POSITION: F.lit(UNSPLIT_POSITION)}
        )
    documents = documents.withColumn(ID, new_id.cast("string"))
    return reject(documents, F.when(F.isnull(ID), "missing_id"))


def split(documents: DataFrame, children: Column, output_col: str) -> DataFrame:
    """Explode `children` into one result per element, stored in `output_col`.

    A parent without children produces one empty result. Call `rekey` afterwards to give the
    children their own ids.
    """
    if ORIGIN in documents.columns:
        raise ValueError(
            "split must come before rekey, and can be used once per transform"
        )
    if IS_EMPTY in documents.columns:
        children = F.when(~F.col(IS_EMPTY), children)
    is_accepted = (
        F.isnull(REJECT_REASON) if REJECT_REASON in documents.columns else F.lit(True)
    )
    exploded_children = F.posexplode_outer(F.when(is_accepted, children)).alias(
        POSITION, "_child"
    )
    results = documents.select("*", exploded_children).withColumns(
        {
            output_col: F.col("_child"),
            ORIGIN: F.col(ID),
            POSITION: F.expr(f"coalesce({POSITION}, {UNSPLIT_POSITION})"),
            IS_FIRST: F.expr(f"coalesce({POSITION}, 0) = 0"),
            IS_EMPTY: F.isnull(POSITION) & is_accepted,
        }
    )
    return results.drop("_child")


def get_child_id(documents: DataFrame, child_col: str) -> Column:
    """Return the child's `_id`, falling back to its `id`, or null if neither is set."""
    field_names = documents.schema[child_col].dataType.names
    ids = [
        F.col(quoted(child_col))[name].cast("string")
        for name in (ID, "id")
        if name in field_names
    ]
    return F.coalesce(*ids, F.lit(None).cast("string"))


def nullify_empty_results(results: DataFrame, key: Sequence[str] = (ID,)) -> DataFrame:
    """Convert empty results to documents with their source id and null fields (`{}` for JSON)."""
    if IS_EMPTY not in results.columns:
        return results
    body_cols = body_schema(results, key).names
    empty_literal = "'{}'" if body_cols == [SOURCE] else "NULL"
    replacements = {
        name: F.expr(f"if({IS_EMPTY}, {empty_literal}, {quoted(name)})")
        for name in body_cols
    }
    if ORIGIN in results.columns:
        replacements[ID] = F.expr(f"if({IS_EMPTY}, {ORIGIN}, {ID})")
    return results.withColumns(replacements).drop(IS_EMPTY)
