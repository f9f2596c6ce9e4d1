"""Test read schemas, predicate pushdown, column pruning and shuffles in job query plans."""

import re

import pytest

from reshelve.jobs.registry import all_jobs
from reshelve.jobs.tables import SCHEMAS, read_table, table_path
from tests.helpers import get_query_plan, get_shuffled_columns

pytestmark = pytest.mark.usefixtures("as_at_scale")
JOBS = all_jobs()


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_match_parquet_files(spark, sample_dir, name):
    parquet_df = spark.read.parquet(table_path(sample_dir, name))
    assert sorted(read_table(spark, sample_dir, name).dtypes) == sorted(
        parquet_df.dtypes
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("scan_filtered", "GreaterThanOrEqual(updated_at"),
        ("scan_filtered", "In(meta.tag"),
        ("filter_must_not", "Not(EqualNullSafe(meta.tag,beach))"),
    ],
)
def test_predicates_are_pushed_down(spark, sample_dir, name, pushed):
    assert (
        pushed
        in re.search(
            "PushedFilters: .*", get_query_plan(JOBS[name](spark, sample_dir))
        )[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "select_fields",
        "drop_fields",
        "filter_match",
        "find_split_collisions",
        "version_coverage",
    ],
)
def test_unused_nested_fields_are_pruned(spark, sample_dir, name):
    schemas = re.findall(
        "ReadSchema: .*", get_query_plan(JOBS[name](spark, sample_dir))
    )
    assert schemas and not any("images" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name",
    [
        "filter_nested",
        "select_by_stored_queries",
        "dry_run_rewrite",
        "normalize_one_or_many",
    ],
)
def test_per_document_jobs_scan_once_without_shuffle(spark, sample_dir, name):
    result_df = JOBS[name](spark, sample_dir)
    assert get_shuffled_columns(result_df) == []
    assert get_query_plan(result_df).count("ReadSchema") == 1


@pytest.mark.parametrize(
    "name, times",
    [
        ("compact_change_feed", 1),
        ("reconcile_stores", 2),
        ("bulk_item_outcomes", 0),
        ("compare_group_checksums", 0),
    ],
)
def test_body_columns_are_not_shuffled_unnecessarily(spark, sample_dir, name, times):
    shuffles = get_shuffled_columns(JOBS[name](spark, sample_dir))
    body_columns = {"bus", "first", "_source", "_target"}
    assert sum(bool(columns & body_columns) for columns in shuffles) == times
