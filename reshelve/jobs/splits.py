"""Split sales into one document per unit and handle the resulting id collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.columns import CLAIMS, ID, POSITION, REJECT_REASON, document_schema
from reshelve.jobs import sales
from reshelve.jobs.tables import read_spread, read_table
from reshelve.jobs.workspace import (
    create_empty_collection,
    save_as_collection,
    stored_copy,
)
from reshelve.operators import graphs, verbs
from reshelve.operators.lookup import Lookup
from reshelve.operators.running import OrderedGroups
from reshelve.operators.skew import salted_join
from reshelve.plans.migration import Migration
from reshelve.session import materialize
from reshelve.storage.store import Store


def migration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the split and count the outcomes for sales and units, without writing anything."""
    source = read_table(spark, data_dir, "sale_docs")
    return Migration(transform=sales.split_by_unit).dry_run(source)


def split_sales_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each unit as a document in a new collection, with an id from its market's range."""
    source = read_spread(spark, data_dir, "sale_docs")
    target = create_empty_collection(
        spark, "sale_unit", document_schema(sales.split_by_unit(source))
    )
    Migration(transform=sales.split_by_unit).run(source, target)
    return target.read()


def split_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sales in place. Each unit overwrites any existing document with the same id."""

    def split(documents: DataFrame) -> DataFrame:
        return sales.split_by_unit(documents).withColumn("bus", F.array("bus"))

    collection = stored_copy(spark, data_dir, "sale_docs")
    Migration(transform=split).run(collection, collection)
    return collection.read()


def split_enrich_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich published units with title and provider, and route them to per-market collections.

    Once written, the collections are added to an alias, and the result is read through it.
    """
    providers = read_table(spark, data_dir, "providers").select(
        "provider_id", "provider_name"
    )
    parents = (
        Lookup(providers, ["provider_id"])
        .attach(read_spread(spark, data_dir, "sale_docs"), "provider")
        .selectExpr(
            f"{ID} AS parent_key", "id", "bus", "title", "provider.provider_name"
        )
    )
    units = (
        sales.build_unit_documents(parents, "title", "provider_name", "parent_key")
        .where("bus.active = 'published'")
        .withColumn("collection_name", F.expr("'sale_' || bus.bu"))
    )
    sort_key = F.struct("parent_key", POSITION)
    deduplicated = verbs.collapse(units, ["collection_name", ID], sort_key, "index")
    documents = deduplicated.drop("parent_key", POSITION, CLAIMS)

    store = Store.scratch(spark, "markets")
    collection_names = [f"sale_{market}" for market in sales.MARKETS]
    schema = documents.drop("collection_name").schema
    for name in collection_names:
        store.collection(name).create(schema)
    store.route(documents, "collection_name")
    read_alias = store.alias("sale_units")
    read_alias.update(add=collection_names)

    unrouted = _find_published_units_without_id(
        read_table(spark, data_dir, "sale_docs")
    )
    unrouted_collection = store.save("unrouted_unit", unrouted, [ID, "unit_pos"])
    unrouted_collection.report(
        "routing", {"unrouted": unrouted_collection.version().size}
    )
    return read_alias.read("collection_name")


def find_split_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units whose ids would collide in the split, and flag the one kept for each id."""
    claims = sales.get_unit_id_claims(read_table(spark, data_dir, "sale_docs"))
    duplicate_ids = (
        claims.groupBy("new_id")
        .agg(
            F.count("*").alias("n_claims"),
            F.count_if("is_first_claim").alias("n_parents"),
            F.max(F.struct("parent_key", "unit_pos")).alias("winner"),
        )
        .where("n_claims > 1")
    )
    collisions = salted_join(claims, duplicate_ids, ["new_id"], ["parent_key"], "inner")
    return collisions.selectExpr(
        "* EXCEPT (is_first_claim, winner)", "winner = (parent_key, unit_pos) AS wins"
    )


def group_colliding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sales into connected components linked by colliding unit ids.

    Sales that share an id get an edge only to the one with the smallest key, not pairwise edges.
    """
    claims = sales.get_unit_id_claims(read_table(spark, data_dir, "sale_docs"))
    shared_ids = (
        claims.groupBy("new_id")
        .agg(F.min("parent_key").alias("least"), F.max("parent_key").alias("greatest"))
        .where("least != greatest")
    )
    edges = salted_join(claims, shared_ids, ["new_id"], ["parent_key"], "inner")
    components = graphs.connected_components(
        edges.selectExpr("parent_key AS a", "least AS b")
    )
    members = materialize(components.toDF(ID, "component"), "components")
    groups = members.groupBy("component").agg(
        F.min(ID).alias("group_key"), F.count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"], [ID]).drop("component")


def renumber_split_units(
    spark: SparkSession, data_dir: str, start: int = 1_000_000_000_000
) -> DataFrame:
    """Split sales into units with new sequential ids, and save the old-to-new id mapping.

    Each sale's id offset is a running sum of unit counts, which avoids sorting the units.
    """
    source = read_table(spark, data_dir, "sale_docs").selectExpr(
        f"{ID} AS parent_key", "bus"
    )
    positions = F.array_compact(
        F.transform("bus", lambda unit, i: F.when(sales.is_split_off(unit), i))
    )
    parents = OrderedGroups.of(
        source.withColumn("positions", positions), [], ["parent_key"]
    )
    units = (
        parents.sum_before("offset", F.array_size("positions"))
        .rows()
        .selectExpr("*", "posexplode(positions) AS (nth, unit_pos)")
        .withColumn("id", F.expr("offset + nth") + start)
        .select(
            F.col("id").cast("string").alias(ID),
            "id",
            "parent_key",
            "unit_pos",
            sales.renumbered(F.expr("bus[unit_pos]"), F.col("id")).alias("bus"),
        )
    )
    store = Store.scratch(spark, "renumbered")
    saved_units = store.save("sale_unit", units).read()
    id_map = saved_units.selectExpr(
        "parent_key", "unit_pos", "bus.oldId AS old_id", "id AS new_id"
    )
    store.save("unit_id_map", id_map, ["parent_key", "unit_pos"])
    return saved_units


def resolve_id_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each id remapped by past migrations to its final id, flagging cycles."""
    moves = read_table(spark, data_dir, "id_moves").dropna(subset=["old_id", "new_id"])
    latest_moves = (
        moves.groupBy("old_id").agg(F.max_by("new_id", "move_id")).toDF("start", "end")
    )
    chains = graphs.resolve_chains(latest_moves)
    return chains.selectExpr(
        "start AS old_id", "end AS final_id", "hops", "end IS NULL AS in_loop"
    )


def repoint_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the price history with each sale id remapped to the sale's current id.

    `former_sale_id` is set where the id changed. Prices whose id chain has a cycle are rejected.
    """
    chains = resolve_id_chains(spark, data_dir).where("in_loop OR hops > 0")
    id_lookup = Lookup(
        chains.selectExpr("old_id AS sale_id", "final_id", "in_loop"), ["sale_id"]
    )
    prices = read_table(spark, data_dir, "unit_prices")
    remapped = id_lookup.attach(prices, "moved", spread_by=["price_id"]).withColumns(
        {
            "sale_id": F.expr("coalesce(moved.final_id, sale_id)"),
            "former_sale_id": F.expr("nvl2(moved.final_id, sale_id, NULL)"),
            REJECT_REASON: F.expr("if(moved.in_loop, 'id_moves_in_circles', NULL)"),
        }
    )
    return save_as_collection("unit_price", remapped.drop("moved"), ["price_id"]).read()


def _find_published_units_without_id(documents: DataFrame) -> DataFrame:
    return (
        documents.selectExpr(
            ID, "id", "bus.active AS states", "posexplode(bus.bu) AS (unit_pos, bu)"
        )
        .where("states[unit_pos] = 'published'")
        .where(sales.unit_id(F.col("id"), F.col("bu")).isNull())
        .drop("states")
    )
