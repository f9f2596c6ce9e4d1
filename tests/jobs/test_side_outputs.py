"""Test the side outputs that jobs persist: reports, quarantined rows, models and id mappings."""

from statistics import mean

import pytest

from reshelve.jobs import (
    changes,
    enrichment,
    migrations,
    splits,
    streams,
    traffic,
    versions,
)
from reshelve.jobs.sales import MARKETS
from reshelve.operators.verbs import ACTIONS
from tests.helpers import assert_same_rows, collect_records, table, collect_tuples


def invalid_changes(data_dir):
    return {
        (change["seq"], "missing_id" if change["_id"] is None else "unknown_action")
        for change in table(data_dir, "bulk_changes")
        if change["_id"] is None or change["bulk_action"] not in ACTIONS
    }


def test_split_report_matches_dry_run_counts(spark, awkward_dir, left_behind):
    splits.split_sales_by_unit(spark, awkward_dir)
    dry_run_counts = splits.migration_counts(spark, awkward_dir).first()
    units = left_behind("sale_unit")
    assert units.reports() == [{"title": "migration", **dry_run_counts.asDict()}]
    reasons = [row["_reason"] for row in units.rejects().collect()]
    assert len(reasons) == dry_run_counts.rejected
    assert set(reasons) == {"missing_parent_id", "unknown_market", "id_overflow"}


def test_rekeying_accounts_for_every_former_id(spark, awkward_dir, left_behind):
    rekeyed_df = migrations.rekey_documents(spark, awkward_dir).select("former_id")
    all_ids_df = rekeyed_df.union(
        left_behind("sale_by_id").rejects().select("former_id")
    )
    assert collect_tuples(all_ids_df) == {
        (sale["_id"],) for sale in table(awkward_dir, "sale_docs")
    }


def test_renumbering_persists_id_mapping(spark, awkward_dir, left_behind):
    units_df = splits.renumber_split_units(spark, awkward_dir)
    expected = collect_tuples(units_df, "parent_key", "unit_pos", "bus.oldId", "id")
    assert collect_tuples(left_behind("unit_id_map").read()) == expected


def test_only_missing_tags_are_imputed(spark, awkward_dir, left_behind):
    predictions = dict(
        collect_tuples(
            enrichment.learn_missing_tags(spark, awkward_dir), "_id", "predicted_tag"
        )
    )
    expected = table(awkward_dir, "sale_docs")
    for sale in expected:
        meta = sale["meta"] or {"rank": None, "tag": None}
        sale["meta"] = (
            meta
            if meta["tag"] is not None
            else meta | {"tag": predictions[sale["_id"]]}
        )
    assert_same_rows(collect_records(left_behind("sale").read()), expected)
    assert 0 <= left_behind("tag_model").reports()[0]["accuracy"] <= 1


def test_stored_cost_model_reproduces_predictions(spark, awkward_dir, left_behind):
    row = traffic.learn_bulk_cost(spark, awkward_dir).first()
    model = left_behind("request_size").version().settings["model"]
    terms = [weight * row[name] for name, weight in model["weights"].items()]
    assert row.predicted_ms == pytest.approx(model["intercept"] + sum(terms))


def test_cost_model_reports_holdout_error(spark, sample_dir, left_behind):
    holdout_rows = (
        traffic.learn_bulk_cost(spark, sample_dir)
        .where("NOT is_training")
        .dropna()
        .collect()
    )
    (report,) = left_behind("request_size").reports()
    errors = [abs(row.took_ms - row.predicted_ms) for row in holdout_rows]
    assert report["mean_absolute_error_ms"] == pytest.approx(mean(errors))


def test_undelivered_changes_are_partitioned_by_decision_with_full_payload(
    spark, awkward_dir, new_folder
):
    decisions = dict(
        collect_tuples(
            changes.resend_failed_changes(spark, awkward_dir), "seq", "decision"
        )
    )
    resend_df = spark.read.parquet(f"{new_folder('undelivered-*')}/decision=resend")
    expected = {
        change["seq"]: {name: change[name] for name in ("seq", "_id", "title", "bus")}
        for change in table(awkward_dir, "bulk_changes")
        if decisions.get(change["seq"]) == "resend"
    }
    assert expected
    assert_same_rows(
        collect_records(resend_df.select("seq", "_id", "title", "bus")),
        expected.values(),
    )


def test_stream_enrichment_quarantines_each_invalid_change_once(
    spark, awkward_dir, new_folder
):
    streams.stream_enrich_changes(spark, awkward_dir)
    quarantine_df = spark.read.parquet(new_folder("clean-feed-*")).where(
        "verdict = 'invalid'"
    )
    assert (
        collect_tuples(quarantine_df, "seq", "_reason")
        == invalid_changes(awkward_dir)
        != set()
    )


def test_export_records_rejected_changes(spark, awkward_dir, left_behind):
    traffic.export_bulk_files(spark, awkward_dir)
    assert collect_tuples(
        left_behind("left_out").read(), "seq", "reason"
    ) == invalid_changes(awkward_dir)


def test_routing_reports_published_units_without_id(spark, sample_dir, left_behind):
    splits.split_enrich_and_route(spark, sample_dir)
    expected = {
        (sale["_id"], position)
        for sale in table(sample_dir, "sale_docs")
        for position, unit in enumerate(sale["bus"] or [])
        if unit and unit["active"] == "published"
        if sale["id"] is None or unit["bu"] not in MARKETS
    }
    unrouted = left_behind("unrouted_unit")
    assert collect_tuples(unrouted.read(), "_id", "unit_pos") == expected
    assert unrouted.reports() == [{"title": "routing", "unrouted": len(expected)}]


def test_enrichment_reports_sales_without_matching_provider(
    spark, awkward_dir, left_behind
):
    enrichment.enrich_with_provider(spark, awkward_dir)
    provider_ids = {
        provider["provider_id"] for provider in table(awkward_dir, "providers")
    }
    n_unmatched = sum(
        sale["provider_id"] not in provider_ids
        for sale in table(awkward_dir, "sale_docs")
    )
    assert left_behind("sale").reports() == [
        {"title": "enrichment", "unmatched": n_unmatched}
    ]


def test_pending_counts_are_reported_per_version(spark, awkward_dir, left_behind):
    versions.apply_pending_versions(spark, awkward_dir)
    version_codes = [
        {entry["code"] for entry in sale["tech_histo"] or [] if entry}
        for sale in table(awkward_dir, "sale_docs")
    ]
    expected = {
        f"version_{n}": sum(n not in applied for applied in version_codes)
        for n in (1, 2, 3)
    }
    report = left_behind("sale_docs").reports()[-1]
    assert report == {"title": "versions", "documents": len(version_codes), **expected}
