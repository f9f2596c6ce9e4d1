from reshelve.functions import history
from reshelve.jobs import sales
from reshelve.jobs.tables import read_table
from tests.helpers import assert_same_rows, get_shuffled_columns


def test_apply_pending_revisions_is_idempotent(spark, awkward_dir):
    first_run = history.apply_pending_revisions(
        read_table(spark, awkward_dir, "sale_docs"), sales.all_revisions()
    )
    second_run = history.apply_pending_revisions(first_run, sales.all_revisions())
    assert_same_rows(second_run.collect(), first_run.collect())
    assert get_shuffled_columns(second_run) == []


def test_roll_back_reverts_only_latest_revision(spark):
    revision = history.Revision(1, "double", "n", lambda n: n * 2, undo=lambda n: n / 2)
    schema = "n double, log array<struct<code: int, label: string>>"
    documents = spark.createDataFrame(
        [(3.0, None), (4.0, [(1, "double"), (2, "later")])], schema
    )
    migrated = history.apply_pending_revisions(documents, [revision], "log")
    assert migrated.first() == (6.0, [(1, "double")])
    assert history.roll_back(migrated, revision, "log").collect() == [
        (3.0, []),
        documents.tail(1)[0],
    ]
