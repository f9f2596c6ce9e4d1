"""Input tables for the jobs, each stored as `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reshelve.storage.files import Folder

SALE_BODY = """
    id bigint, provider_id bigint, title string, description string, updated_at timestamp_ntz,
    meta struct<rank: string, tag: string>,
    bus array<struct<
        id: bigint, bu: string, active: string,
        locales: array<struct<
            lang: string,
            images: array<string>,
            criteria_filters: array<struct<name: string, code: string, label: string>>>>>>,
    tech_histo array<struct<code: int, label: string>>
"""

SCHEMAS = {
    # Sales with one unit per market in `bus`: the source and the pre-migration target.
    "sale_docs": f"_id string, {SALE_BODY}",
    "target_docs": f"_id string, {SALE_BODY}",
    # The change feed for target_docs, and the acknowledgement of each delivery attempt.
    "bulk_changes": f"""seq bigint, sent_at timestamp_ntz, received_at timestamp_ntz,
        bulk_action string, _id string, {SALE_BODY}""",
    "bulk_acks": """seq bigint, attempt int, acked_at timestamp_ntz, http_status int,
        error_text string""",
    # A dump of schemaless collections, and recorded bulk requests against them.
    "raw_docs": "_index string, _type string, _id string, _source string",
    "bulk_requests": """request_id bigint, sent_at timestamp_ntz, _index string, _type string,
        payload string, took_ms bigint""",
    # Recorded responses from scroll scans over sales.
    "scroll_pages": """response_id bigint, scan_id bigint, page_no int, fetched_at timestamp_ntz,
        response string""",
    # Tables from the business database.
    "providers": "provider_id bigint, provider_name string, country string, stars int",
    "unit_prices": """price_id bigint, sale_id bigint, bu string, valid_from timestamp_ntz,
        price_cents bigint, currency string""",
    "id_moves": "move_id bigint, old_id bigint, new_id bigint, moved_at timestamp_ntz",
    # Existing indices. Stored migrations are in migration_plans; see `plans.settings.Plan`.
    "index_catalog": """index_name string, aliases array<string>, index_settings string,
        mappings string""",
}

# Below this many bytes per core, Spark creates too few input splits to use every core.
SMALL_BYTES_PER_CORE = 4 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with its declared schema. Pass a narrower `schema` to prune fields."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it across all cores if small."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = table_bytes(spark, data_dir, name) < num_cores * SMALL_BYTES_PER_CORE
    return df.repartition(num_cores) if is_small else df


def read_feed(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the change feed's sequence number, action, id and body, without delivery timestamps."""
    read_fn = read_spread if spread else read_table
    return read_fn(spark, data_dir, "bulk_changes").drop("sent_at", "received_at")


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    return Folder(spark, table_path(data_dir, name)).size()
