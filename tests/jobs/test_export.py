"""Test the bulk export's edge-case handling and scan count on a synthetic change feed."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from reshelve.jobs import traffic
from tests.helpers import with_read_counter, collect_tuples

COLUMNS = "seq long, bulk_action string, _id string, title string"
VALID_ROWS = [(3, "delete", "1", "x"), (1, "index", "1", ""), (2, "update", "", None)]
INVALID_ROWS = [(4, "index", None, "x"), (5, None, "1", None)]
EXPECTED_EXPORTED = {
    ("1", 1, "index", ""),
    ("1", 2, "delete", None),
    ("", 1, "update", None),
}
EXPECTED_REJECTED = {(4, "missing_id"), (5, "unknown_action")}


@pytest.mark.parametrize(
    "changes, exported, left_out",
    [
        ((VALID_ROWS + INVALID_ROWS) * 2, EXPECTED_EXPORTED, EXPECTED_REJECTED),
        (VALID_ROWS, EXPECTED_EXPORTED, set()),
        (INVALID_ROWS, set(), EXPECTED_REJECTED),
        ([], set(), set()),
    ],
)
def test_export_handles_duplicate_invalid_and_empty_input(
    spark, tmp_path, left_behind, changes, exported, left_out
):
    spark.createDataFrame(changes, COLUMNS).write.parquet(
        f"{tmp_path}/bulk_changes.parquet"
    )
    result_df = traffic.export_bulk_files(spark, str(tmp_path))
    assert collect_tuples(result_df, "_id", "nth", "bulk_action", "title") == exported
    assert collect_tuples(left_behind("left_out").read(), "seq", "reason") == left_out


def test_export_avoids_extra_scans_for_row_counts(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    feed_df = with_read_counter(
        spark.createDataFrame(VALID_ROWS + INVALID_ROWS, COLUMNS), rows_read
    )
    monkeypatch.setattr(traffic, "read_feed", lambda *_: feed_df)
    monkeypatch.setattr(DataFrame, "count", lambda df: pytest.fail(f"counted {df}"))
    assert len(traffic.export_bulk_files(spark, "unused").collect()) == len(VALID_ROWS)
    assert rows_read.value == 2 * len(VALID_ROWS + INVALID_ROWS)
