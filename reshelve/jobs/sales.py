"""Business rules for sale documents, shared by several jobs.

A sale lists its units in `bus`, one per market `bu`. A unit has locales, and a locale has search
criteria, such as the board type or the region.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.columns import ID, POSITION
from reshelve.functions import nested, predicates
from reshelve.functions.history import Revision, apply_pending_revisions
from reshelve.operators import results
from reshelve.plans.migration import Migration

# Each market is assigned a range of unit ids, in this order.
MARKETS = ("fr", "uk", "it", "es", "pl", "ch", "be", "nl", "de")
IDS_PER_MARKET = 100_000
RETIRED_MARKET = "br"

# Path to the criteria array, and the names of the criteria that version 1 rewrites.
CRITERIA_PATH = "bus.locales.criteria_filters"
BOARD = "c.pe"
OLD_REGION = "_c.de"
NEW_REGION = "_c_de"

# History label for version 1. The spelling matches what migrated documents already store.
REWRITE_LABEL = (
    "Switch criteria_filters pension code and label values, "
    'Replace criteri_filters "_c.de" key to "_c_de" (regions)'
)


def is_published(unit: Column) -> Column:
    return predicates.match(unit["active"], "published")


def has_unpublished_unit() -> Column:
    """Some unit is not published, which is weaker than no unit being published."""
    return predicates.nested(
        "bus", lambda unit: predicates.must_not(is_published(unit))
    )


def without_retired(units: Column) -> Column:
    return nested.remove_elements(lambda unit: unit["bu"] == RETIRED_MARKET)(units)


def count_images(sales: DataFrame) -> DataFrame:
    """Add `nr_of_images` to each unit, counting only the images of its first locale."""

    def add_image_count(unit: Column) -> Column:
        images = F.get(unit["locales"], 0)["images"]
        return unit.withField("nr_of_images", F.zeroifnull(F.array_size(images)))

    return nested.update_field(sales, "bus", nested.map_elements(add_image_count))


def rewritten(
    criterion: Column, old_name: str = OLD_REGION, new_name: str = NEW_REGION
) -> Column:
    """Apply version 1 to a criterion: swap code and label for boards, and rename regions."""
    name = criterion["name"]
    return (
        F.when(name == BOARD, nested.swap_fields(criterion, "code", "label"))
        .when(name == old_name, criterion.withField("name", F.lit(new_name)))
        .otherwise(criterion)
    )


def build_criteria_revision(label: str = REWRITE_LABEL) -> Revision:
    """Build version 1. It must run only once per document, as a second swap undoes the first."""
    rollback = nested.map_elements(
        lambda criterion: rewritten(criterion, NEW_REGION, OLD_REGION)
    )
    return Revision(1, label, CRITERIA_PATH, nested.map_elements(rewritten), rollback)


def all_revisions() -> list[Revision]:
    return [
        build_criteria_revision("v1"),
        Revision(2, "v2", CRITERIA_PATH, nested.deduplicate_elements("name", "code")),
        Revision(3, "v3", "bus", without_retired),
    ]


def build_revision_migration(revisions: Sequence[Revision]) -> Migration:
    """Build a migration that applies pending revisions and passes up-to-date sales through."""
    return Migration(
        transform=lambda documents: apply_pending_revisions(documents, revisions)
    )


def unit_id(sale_id: Column, market: Column) -> Column:
    """Compute a unit's id in its market's range, or null on an unknown market or overflow."""
    offsets = ", ".join(
        f"'{code}', {i * IDS_PER_MARKET}L" for i, code in enumerate(MARKETS)
    )
    return F.try_add(sale_id, F.try_element_at(F.expr(f"map({offsets})"), market))


def renumbered(unit: Column, new_id: Column) -> Column:
    """Set a unit's `id` to `new_id`, keeping the previous value in `oldId`."""
    return unit.withField("oldId", unit["id"]).withField("id", new_id)


def is_split_off(unit: Column) -> Column:
    """Match units that become separate documents: non-null and not in the retired market."""
    return unit.isNotNull() & ~unit["bu"].eqNullSafe(RETIRED_MARKET)


def split_by_unit(sales: DataFrame) -> DataFrame:
    """Explode sales into one document per unit, rejecting units that cannot be assigned an id."""
    unit, sale_id = F.col("bus"), F.col("id")
    new_id = unit_id(sale_id, unit["bu"])
    reject_reason = (
        F.when(new_id.isNotNull(), None)
        .when(sale_id.isNull(), "missing_parent_id")
        .when(unit["bu"].isin(*MARKETS), "id_overflow")
        .otherwise("unknown_market")
    )
    units = results.split(
        sales.select(ID, "id", "bus"), F.filter("bus", is_split_off), "bus"
    )
    units = results.rekey(results.reject(units, reject_reason), new_id)
    return units.withColumns({"id": new_id, "bus": renumbered(unit, new_id)})


def build_unit_documents(sales: DataFrame, *parent_cols: str) -> DataFrame:
    """Return `_id`, `id`, `bus`, `parent_cols` and `_position` for each unit assigned an id."""
    units = sales.select(
        "id", F.posexplode("bus").alias(POSITION, "unit"), *parent_cols
    )
    unit, new_id = F.col("unit"), F.col("id")
    return (
        units.withColumn("id", unit_id(F.col("id"), unit["bu"]))
        .where("id IS NOT NULL")
        .select(
            new_id.cast("string").alias(ID),
            "id",
            renumbered(unit, new_id).alias("bus"),
            *parent_cols,
            POSITION,
        )
    )


def get_unit_id_claims(sales: DataFrame) -> DataFrame:
    """Return each unit's new id, flagging the first unit to claim that id within its sale.

    Only the market code is read from each unit.
    """
    return (
        sales.selectExpr(f"{ID} AS parent_key", "id", "bus.bu AS markets")
        .selectExpr("*", "posexplode(markets) AS (unit_pos, bu)")
        .withColumn("new_id", unit_id(F.col("id"), F.col("bu")))
        .withColumn(
            "is_first_claim", F.expr("array_position(markets, bu) = unit_pos + 1")
        )
        .where("new_id IS NOT NULL")
        .drop("id", "markets")
    )
