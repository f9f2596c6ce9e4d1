"""Jobs that enrich documents using lookup tables, user-defined callbacks or a trained model."""

import re
import unicodedata

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reshelve.columns import IS_EMPTY, ID, document_schema
from reshelve.jobs.tables import SALE_BODY, read_spread, read_table
from reshelve.jobs.workspace import save_as_collection
from reshelve.operators import callbacks, lookup, tagging
from reshelve.operators.lookup import Lookup
from reshelve.storage.store import Store

# Hold out about one in N tagged sales from training to evaluate accuracy.
HOLDOUT_MODULUS = 5


def enrich_with_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each sale with its provider's details and report the number of unmatched sales."""
    providers = Lookup(read_table(spark, data_dir, "providers"), ["provider_id"])
    enriched_df = providers.attach(
        read_spread(spark, data_dir, "sale_docs"), "provider"
    )
    observation = Observation()
    unmatched_count = F.expr("count_if(provider IS NULL) AS unmatched")
    target = save_as_collection(
        "sale", enriched_df.observe(observation, unmatched_count)
    )
    target.report("enrichment", observation.get)
    return target.read()


def enrich_with_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each unit's effective `price` as of its sale's last update.

    If several prices share a start time, the last one recorded is used. A negative or null
    amount means the price was withdrawn.
    """
    source = read_table(spark, data_dir, "sale_docs")
    prices = read_table(spark, data_dir, "unit_prices").withColumnsRenamed(
        {"sale_id": "id", "valid_from": "updated_at"}
    )
    markets = source.selectExpr(
        ID, "id", "updated_at", "explode(array_distinct(bus.bu)) AS bu"
    )
    price_entry = F.struct("bu", F.struct("price.price_cents", "price.currency"))
    prices_by_sale = (
        lookup.join_as_of(
            markets.dropna(), prices, ["id", "bu"], "updated_at", "price_id", "price"
        )
        .where("price.price_cents >= 0")
        .groupBy(ID)
        .agg(F.map_from_entries(F.collect_list(price_entry)).alias("prices"))
    )

    def add_price(unit: Column) -> Column:
        return unit.withField("price", F.try_element_at("prices", unit["bu"]))

    enriched_df = source.join(prices_by_sale, ID, "left").withColumn(
        "bus", F.transform("bus", add_price)
    )
    return save_as_collection("sale", enriched_df.drop("prices")).read()


def nest_rows_into_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per order, with the customer name and a sorted array of line items."""
    orders = read_table(spark, data_dir, "orders")
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    line_items = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS id",
        "l_linenumber AS line_no",
        "l_partkey AS part_id",
        "l_suppkey AS supplier_id",
        "l_linestatus AS state",
    )
    enriched_df = (
        Lookup(customers, ["c_custkey"])
        .attach(
            orders.withColumnRenamed("o_custkey", "c_custkey"),
            "customer",
            ["o_orderkey"],
        )
        .selectExpr(
            f"string(o_orderkey) AS {ID}", "o_orderkey AS id", "customer.c_name"
        )
        .withColumnRenamed("c_name", "customer_name")
    )
    return save_as_collection(
        "order", lookup.nest_children(enriched_df, line_items, ["id"], "order_lines")
    ).read()


def map_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a URL slug to each sale with a Python callback, since Spark cannot strip accents."""
    source = read_spread(spark, data_dir, "sale_docs")
    results = callbacks.map_documents(source, add_slug, f"{SALE_BODY}, slug string")
    return results.where(f"NOT {IS_EMPTY}").select(document_schema(results).names)


def add_slug(body: dict, doc_id: str) -> dict:
    """Add a slug from the title and id, e.g. ' Île & Café' with id 7 gives 'ile-cafe~7'."""
    decomposed = unicodedata.normalize("NFKD", body["title"] or "")
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    words = re.findall("[a-z0-9]+", unaccented.lower()) or ["untitled"]
    return {**body, "slug": f"{'-'.join(words)}~{doc_id}"}


def learn_missing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a theme tag classifier on titles and store the sales with missing tags imputed.

    Returns each sale's role ('train', 'test' or 'fill') with its known and predicted tags.
    """
    source = read_table(spark, data_dir, "sale_docs")
    role = f"""CASE WHEN meta.tag IS NULL THEN 'fill'
                    WHEN crc32({ID}) % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END"""
    titles = source.selectExpr(ID, f"{role} AS role", "meta.tag AS known_tag", "title")

    store = Store.scratch(spark, "tags")
    weights = tagging.fit_word_weights(
        titles.where("role = 'train'"), "title", "known_tag"
    )
    model = store.save("tag_model", weights, ["word", "label"])
    scored_df = tagging.predict_labels(titles, "title", model.read(), "predicted_tag")
    observation = Observation()
    test_accuracy = F.expr(
        "avg(if(role = 'test', int(predicted_tag <=> known_tag), NULL)) AS accuracy"
    )
    predictions = store.save(
        "predicted_tag", scored_df.observe(observation, test_accuracy)
    ).read()
    model.report("held-out", observation.get)

    imputed_tags = predictions.where("role = 'fill'").select(ID, "predicted_tag")
    meta = F.expr("nvl2(predicted_tag, struct(meta.rank, predicted_tag AS tag), meta)")
    imputed_df = (
        source.where("meta.tag IS NULL").join(imputed_tags, ID).withColumn("meta", meta)
    )
    store.save(
        "sale",
        source.where("meta.tag IS NOT NULL").union(imputed_df.drop("predicted_tag")),
    )
    return predictions
