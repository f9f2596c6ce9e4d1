"""Read, write and model a search cluster's request and response traffic."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.columns import (
    ACTION,
    COLLECTION_KEY,
    DUMP_KEY,
    ID,
    REJECT_REASON,
    SEQ,
    SOURCE,
)
from reshelve.functions import schemas, variants
from reshelve.jobs.tables import SALE_BODY, read_feed, read_spread, read_table
from reshelve.jobs.workspace import bucketed_copy, save_as_collection
from reshelve.operators import feeds, regression, schemaless
from reshelve.operators.running import number_rows
from reshelve.plans import feed_writes
from reshelve.session import materialize_measured
from reshelve.sources import batches, bulk, scroll
from reshelve.storage.store import Store


def load_scroll_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed sale collection from recorded scroll pages, keeping the latest hit per id."""
    json_store = Store.scratch(spark, "responses", "json")
    pages = json_store.save(
        "scroll_pages", read_spread(spark, data_dir, "scroll_pages"), key=()
    ).read()
    hits = scroll.read_hits(pages, schemas.as_schema(SALE_BODY))
    return save_as_collection("sale", scroll.get_latest_hits(hits)).read()


def audit_scroll_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each recorded scroll scan is complete and therefore a reliable copy."""
    return scroll.audit_scans(read_spread(spark, data_dir, "scroll_pages"))


def export_bulk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid changes as bulk files, then read them back.

    `nth` numbers each id's changes in the order they appear in the files.
    """
    feed = read_feed(spark, data_dir)
    store = Store.scratch(spark, "export")
    output_dir = f"{store.root.path}/requests"
    rejected, n_valid = feeds.validate_feed(feed)
    store.save("left_out", rejected.withColumnRenamed(REJECT_REASON, "reason"), [SEQ])
    bulk.write_files(feeds.filter_valid_changes(feed), output_dir, n_changes=n_valid)

    items = bulk.read_files(spark, output_dir).select(
        "file", "item_no", ID, ACTION, "body"
    )
    items, metrics = materialize_measured(items, "items", n_rows=F.count("*"))
    numbered = number_rows(items, [ID], ["file", "item_no"], "nth", metrics["n_rows"])
    decoded = numbered.selectExpr(ID, "nth + 1 AS nth", ACTION, "body")
    return bulk.parse_bodies(decoded, schemas.as_schema(SALE_BODY))


def import_bulk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse recorded bulk requests into a table of items. A malformed request produces one row."""
    requests = read_spread(spark, data_dir, "bulk_requests")
    items = bulk.decode_requests(
        requests.select("request_id", *COLLECTION_KEY, "payload")
    )
    collection = save_as_collection("bulk_item", items, ["request_id", "item_no"])
    all_items = collection.read().unionByName(
        collection.rejects(), allowMissingColumns=True
    )
    return all_items.select(
        "request_id", "item_no", *COLLECTION_KEY, ACTION, ID, "body"
    )


def replay_bulk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dumped collections by replaying the recorded bulk requests."""
    dump = bucketed_copy(spark, data_dir, "raw_docs", DUMP_KEY)
    feed_writes.replay_requests(dump, read_spread(spark, data_dir, "bulk_requests"))
    n_keys = F.array_size(F.map_keys(variants.members(schemaless.BODY)))
    documents = schemaless.with_parsed_body(dump.read())
    return documents.select(
        *DUMP_KEY, "last_request_id", n_keys.alias("n_keys"), SOURCE
    )


def offline_sender(batch: Sequence[batches.Change]) -> list[int]:
    """Simulate a target offline, returning 400 for bodies with a null `id` and 200 otherwise."""
    return [400 if change.body["id"] is None else 200 for change in batch]


def send_bulk_batches(
    spark: SparkSession,
    data_dir: str,
    sender: batches.Sender = offline_sender,
    batch_size: int = 500,
) -> DataFrame:
    """Send all sales in batches and save the response for each sale, quarantining failures."""
    responses = batches.send_in_batches(
        read_spread(spark, data_dir, "sale_docs"), sender, batch_size
    )
    collection = save_as_collection(
        "receipt", batches.reject_failed_responses(responses)
    )
    all_responses = collection.read().unionByName(
        collection.rejects(), allowMissingColumns=True
    )
    return all_responses.select(responses.columns)


def learn_bulk_cost(
    spark: SparkSession, data_dir: str, train_until: str = "2024-07-12 00:00:00"
) -> DataFrame:
    """Predict bulk request latency from the payload's line count and size in bytes.

    The model is trained on requests sent before `train_until` and evaluated on later ones.
    It is saved in the `model` setting of the request size table.
    """
    is_before_cutoff = F.col("sent_at") < F.lit(train_until).cast("timestamp_ntz")
    n_bytes = F.octet_length("payload").cast("long")
    requests = (
        read_table(spark, data_dir, "bulk_requests")
        .where("payload IS NOT NULL")
        .select(
            "request_id",
            (n_bytes - F.octet_length(F.replace("payload", F.lit("\n")))).alias(
                "n_lines"
            ),
            n_bytes.alias("n_bytes"),
            (is_before_cutoff & F.isnotnull("took_ms")).alias("is_training"),
            "took_ms",
        )
    )
    # Scan the payloads only once. Training and prediction then read five values per request.
    features = save_as_collection("request_size", requests, ["request_id"])
    train_df = features.read().where("is_training")
    model = regression.fit_least_squares(train_df, ["n_lines", "n_bytes"], "took_ms")
    features.configure(model=asdict(model) if model else None)

    prediction_col = model.prediction() if model else F.lit(None).cast("double")
    predictions = features.read().withColumn("predicted_ms", prediction_col)
    mae_expr = "avg(abs(took_ms - predicted_ms)) AS mean_absolute_error_ms"
    features.report(
        "held-out",
        predictions.where("NOT is_training").selectExpr(mae_expr).first().asDict(),
    )
    return predictions
