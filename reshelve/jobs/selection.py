"""Select the documents and fields that a migration reads."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.columns import COLLECTION_KEY, ID, SOURCE
from reshelve.errors import UnsupportedQueryError
from reshelve.functions import schemas, search_queries
from reshelve.functions.predicates import match, must_not, nested, term
from reshelve.jobs import sales
from reshelve.jobs.tables import SCHEMAS, read_table
from reshelve.jobs.workspace import create_empty_collection, save_as_collection
from reshelve.operators import paging, relevance
from reshelve.operators.paging import Page
from reshelve.operators.python_rows import from_records
from reshelve.plans.indices import iter_settings_rows

RECENT_BEACH_OR_SKI = (
    "updated_at >= TIMESTAMP_NTZ '2024-04-01 00:00:00' AND meta.tag IN ('beach', 'ski')"
)
QUERIES_PER_SCAN = 200


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sales. Row order is not guaranteed."""
    return read_table(spark, data_dir, "sale_docs")


def scan_filtered(
    spark: SparkSession,
    data_dir: str,
    condition: Column | str | None = RECENT_BEACH_OR_SKI,
) -> DataFrame:
    """Read sales matching `condition` with predicate pushdown, or all sales if it is None."""
    documents = scan_collection(spark, data_dir)
    return documents if condition is None else documents.where(condition)


def filter_match(
    spark: SparkSession,
    data_dir: str,
    field: str = "title",
    text: str = "Lagoon, SPA île",
) -> DataFrame:
    """Return sales whose `field` shares at least one word with the search text."""
    return scan_collection(spark, data_dir).where(match(field, text)).select(ID, field)


def filter_must_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that are not tagged 'beach' and have no published unit."""
    condition = must_not(
        term(F.col("meta.tag"), "beach"), nested("bus", sales.is_published)
    )
    return scan_collection(spark, data_dir).where(condition)


def filter_nested(
    spark: SparkSession,
    data_dir: str,
    market: str = "fr",
    lang: str = "fr",
    region: str = "R0",
) -> DataFrame:
    """Return sales that match the market, language and region within the same unit and locale."""

    def region_matches(criterion: Column) -> Column:
        is_region = criterion["name"].isin(sales.OLD_REGION, sales.NEW_REGION)
        return is_region & (criterion["code"] == region)

    def locale_matches(locale: Column) -> Column:
        return (locale["lang"] == lang) & nested(
            locale["criteria_filters"], region_matches
        )

    def unit_matches(unit: Column) -> Column:
        return (unit["bu"] == market) & nested(unit["locales"], locale_matches)

    return scan_collection(spark, data_dir).where(nested("bus", unit_matches))


def select_by_stored_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales matching each stored migration's JSON query, batching queries per scan.

    An unsupported query produces a single row with a null id.
    """
    documents = scan_collection(spark, data_dir)
    plans = read_table(spark, data_dir, "migration_plans").select(
        "plan_id", "search_query"
    )
    match_exprs, unsupported_plans = [], []
    for plan_id, query in iter_settings_rows(plans.dropna(), "plan_id"):
        try:
            match_exprs.append(
                F.when(search_queries.to_condition(query, documents.schema), plan_id)
            )
        except UnsupportedQueryError:
            unsupported_plans.append({"plan_id": plan_id})
    matches = [
        documents.select(F.explode(F.array_compact(F.array(*batch))), ID)
        for batch in batched(match_exprs, QUERIES_PER_SCAN)
    ]
    return reduce(
        DataFrame.union,
        matches,
        from_records(spark, unsupported_plans, f"plan_id long, {ID} string"),
    )


def top_recent_documents(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the most recently updated sales, ranked from 1."""
    page = Page(0, count, sort=[F.desc_nulls_last("updated_at")])
    hits = paging.take_page(scan_collection(spark, data_dir), page, rank="hit_no")
    return hits.withColumn("hit_no", F.col("hit_no").cast("int"))


def page_by_relevance(
    spark: SparkSession,
    data_dir: str,
    field: str = "title",
    text: str = "Lagoon, SPA île",
    page_no: int = 0,
    page_size: int = 50,
) -> DataFrame:
    """Copy one page of search results sorted by relevance, with their rank and BM25 score."""
    scored = relevance.score_matches(scan_collection(spark, data_dir), field, text)
    page = Page(page_no, page_size, sort=[F.desc("score")])
    return save_as_collection(
        "best_matches", paging.take_page(scored, page, rank="hit_no")
    ).read()


def list_page_bounds(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """Return the id range and data size of each page in each dumped collection, for scheduling."""
    documents = read_table(spark, data_dir, "raw_docs")
    return paging.page_bounds(
        documents, COLLECTION_KEY, page_size, F.octet_length(SOURCE)
    )


def sample_for_trial_run(
    spark: SparkSession, data_dir: str, one_in: int = 20
) -> DataFrame:
    """Copy a deterministic sample of sales, stratified by provider, for testing a migration."""
    documents = scan_collection(spark, data_dir)
    target = create_empty_collection(spark, "trial", documents.schema)
    target.upsert(paging.stratified_sample(documents, ["provider_id"], one_in))
    return target.read()


def select_fields(
    spark: SparkSession,
    data_dir: str,
    paths: Sequence[str] = (
        "title",
        "meta.tag",
        "bus.bu",
        "bus.locales.lang",
        "no_such_field",
    ),
) -> DataFrame:
    """Read each sale's id and the listed fields, pruning all others from the scan at any depth."""
    schema = schemas.keep_paths(schemas.as_schema(SCHEMAS["sale_docs"]), [ID, *paths])
    return read_table(spark, data_dir, "sale_docs", schema)


def drop_fields(
    spark: SparkSession,
    data_dir: str,
    paths: Sequence[str] = ("description", "meta.rank", "bus.locales.images", "foo"),
) -> DataFrame:
    """Read all sales, pruning the listed fields from the scan."""
    schema = schemas.drop_paths(schemas.as_schema(SCHEMAS["sale_docs"]), paths)
    return read_table(spark, data_dir, "sale_docs", schema)
