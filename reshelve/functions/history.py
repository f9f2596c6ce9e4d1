"""Idempotent migrations, tracked by a version history in each document.

The history is an array of `(code, label)` entries, oldest first. It is written atomically with
the change it records, so a rerun never applies a revision twice, wherever the last run stopped.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.columns import quoted
from reshelve.functions import nested

HISTORY_COLUMN = "tech_histo"


@dataclass(frozen=True)
class Revision:
    """A versioned transform of the values at a field path, with an optional inverse."""

    code: int
    label: str
    path: str
    change: nested.ColumnTransform
    undo: nested.ColumnTransform | None = None


def has_revision(code: int, history_col: str = HISTORY_COLUMN) -> Column:
    """Check whether the history contains `code`. Never null: a null history means not migrated."""
    return F.array_contains(F.col(history_col)["code"], code).eqNullSafe(True)


def append_history_entry(
    code: int, label: str, history_col: str = HISTORY_COLUMN
) -> Column:
    """Append an entry to the history, treating a null history as empty."""
    entry = F.array(F.struct(F.lit(code).alias("code"), F.lit(label).alias("label")))
    return F.coalesce(F.concat(history_col, entry), entry)


def apply_pending_revisions(
    df: DataFrame, revisions: Iterable[Revision], history_col: str = HISTORY_COLUMN
) -> DataFrame:
    """Apply each document's pending revisions in order, in a single pass."""
    for revision in revisions:
        df = _update_where(
            df,
            ~has_revision(revision.code, history_col),
            revision.path,
            revision.change,
            {
                history_col: append_history_entry(
                    revision.code, revision.label, history_col
                )
            },
        )
    return df


def rollback_outcome(code: int, history_col: str = HISTORY_COLUMN) -> Column:
    """Return each document's `roll_back` outcome: 'rolled_back', 'blocked' or 'not_migrated'."""
    return (
        F.when(_is_latest_revision(code, history_col), "rolled_back")
        .when(has_revision(code, history_col), "blocked")
        .otherwise("not_migrated")
    )


def roll_back(
    df: DataFrame, revision: Revision, history_col: str = HISTORY_COLUMN
) -> DataFrame:
    """Roll back a revision only where it is the latest, since later revisions may depend on it."""
    if revision.undo is None:
        raise ValueError(f"revision {revision.code} has no undo")
    remove_entry = nested.remove_elements(lambda entry: entry["code"] == revision.code)
    return _update_where(
        df,
        _is_latest_revision(revision.code, history_col),
        revision.path,
        revision.undo,
        {history_col: remove_entry(F.col(history_col))},
    )


def _is_latest_revision(code: int, history_col: str) -> Column:
    return F.try_element_at(history_col, F.lit(-1))["code"] == code


def _update_where(
    df: DataFrame,
    condition: Column,
    path: str,
    transform: nested.ColumnTransform,
    history_update: dict[str, Column],
) -> DataFrame:
    updates = {
        path.split(".")[0]: nested.build_updated_column(df, path, transform),
        **history_update,
    }
    return df.withColumns(
        {
            name: F.when(condition, new_value).otherwise(F.col(quoted(name)))
            for name, new_value in updates.items()
        }
    )
