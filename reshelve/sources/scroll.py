"""Read the saved responses of scroll scans.

A page has a `response_id` in fetch order, a `scan_id`, a `page_no` and the JSON `response`, whose
documents are in the `hits.hits` array. Rows with the same `response_id` are duplicates.
"""

import sys
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reshelve.columns import CLAIMS, ID, POSITION, RAW, REJECT_REASON, SOURCE
from reshelve.functions import json_text, variants
from reshelve.functions.nested import with_computed_column
from reshelve.operators import verbs
from reshelve.operators.python_rows import expand_rows
from reshelve.session import materialize


def with_hits(pages: DataFrame) -> DataFrame:
    """Add the `hits` array (null for an invalid response) and the scan's `total`."""
    parsed = variants.with_parsed_json(pages, "response", "_parsed")
    return parsed.select(
        *pages.columns,
        variants.as_array("_parsed", "$.hits.hits").alias("hits"),
        variants.as_long(variants.get_path("_parsed", "$.hits.total")).alias("total"),
    )


def read_hits(pages: DataFrame, schema: StructType) -> DataFrame:
    """Return one typed document per hit, with its `response_id` and `_position`.

    A response without a hits array produces one rejected row. So does each hit that lacks a
    string id or whose body does not match `schema`; other hits in the response are unaffected.
    """
    response = F.col("response")
    hits = with_hits(pages).select(
        "response_id",
        F.expr("hits IS NULL AS _is_bad"),
        F.when(
            F.isnull("hits") | variants.is_unparseable_by_jvm(response), response
        ).alias("response"),
        F.expr(f"posexplode(coalesce(hits, array(NULL))) AS ({POSITION}, hit)"),
    )
    with_fields = with_computed_column(
        hits, "_parts", variants.fields(F.col("hit"), ID, SOURCE)
    )
    doc_id = variants.as_string(F.col("_parts")[ID])
    source = F.col("_parts")[SOURCE]
    reject_reason = (
        F.when(F.col("_is_bad"), "bad_response")
        .when(doc_id.isNull(), "missing_id")
        .when(~variants.is_object(source), "missing_source")
        .otherwise(
            F.concat(F.lit("wrong_type:"), variants.first_type_mismatch(source, schema))
        )
    )
    is_rejected = F.isnotnull(REJECT_REASON)
    raw_hit = _extract_raw_hit(
        F.when(is_rejected & ~F.col("_is_bad"), response), F.col(POSITION)
    )
    raw = F.when(F.col("_is_bad"), response).when(
        is_rejected, F.coalesce(raw_hit, F.to_json("hit"))
    )
    return (
        with_computed_column(with_fields, REJECT_REASON, reject_reason)
        .withColumn("_body", F.when(F.isnull(REJECT_REASON), source.try_cast(schema)))
        .select(
            doc_id.alias(ID),
            "_body.*",
            "response_id",
            POSITION,
            REJECT_REASON,
            raw.alias(RAW),
        )
    )


def read_schemaless_hits(pages: DataFrame) -> DataFrame:
    """Read hits like `read_hits`, but keep each full body as JSON text in `_source`."""
    output_schema = f"{ID} string, {SOURCE} string, {POSITION} int, {REJECT_REASON} string, {RAW} string"
    return expand_rows(
        pages, _hits_as_text, ["response"], output_schema, keep=["response_id"]
    )


def get_latest_hits(hits: DataFrame) -> DataFrame:
    """Return the latest valid hit for each id, plus the deduplicated rejected rows."""
    sort_key = F.struct("response_id", POSITION)
    keyed_hits = hits.withColumn("_apart", F.when(F.isnotnull(REJECT_REASON), sort_key))
    return verbs.collapse(keyed_hits, [ID, "_apart"], sort_key, "index").drop(
        "_apart", CLAIMS
    )


def audit_scans(pages: DataFrame) -> DataFrame:
    """Return one row per scan, reporting whether its pages form a complete copy of the source.

    If a page was fetched more than once, its latest valid response is used.
    """
    ids = F.transform(
        "hits", lambda hit: variants.as_string(variants.get_path(hit, f"$.{ID}"))
    )
    responses = with_hits(pages).select(
        "response_id", "scan_id", "page_no", "total", ids.alias("ids")
    )
    latest_pages = materialize(
        responses.dropDuplicates(["response_id"])
        .groupBy("scan_id", "page_no")
        .agg(
            F.expr("count_if(ids IS NULL) AS n_bad"),
            F.expr("max_by(struct(total, ids), nvl2(ids, response_id, NULL)) AS used"),
        )
        .select("scan_id", "page_no", "n_bad", "used.*"),
        "used-pages",
    )
    scan_metrics = latest_pages.groupBy("scan_id").agg(
        F.expr("sum(n_bad) AS bad_responses"),
        F.expr("count(ids) AS n_pages"),
        F.expr(
            "greatest(max(page_no) + 1L, 0)"
            " - count_if(page_no >= 0 AND ids IS NOT NULL) AS missing_pages"
        ),
        F.expr("max(total) AS expected"),
        F.expr("zeroifnull(sum(array_size(ids))) AS n_hits"),
        F.expr("count_if(array_size(ids) = 0) > 0 AS ended"),
    )
    distinct_id_counts = (
        latest_pages.selectExpr("scan_id", "explode(ids) AS id")
        .groupBy("scan_id")
        .agg(F.count_distinct("id").alias("distinct_ids"))
    )
    return (
        scan_metrics.join(distinct_id_counts, "scan_id", "left")
        .fillna({"distinct_ids": 0})
        .selectExpr(
            "* EXCEPT (ended)",
            "ended",
            "ended AND missing_pages = 0 AND distinct_ids <=> expected AS complete",
        )
    )


def _extract_raw_hit(response: Column, position: Column) -> Column:
    """Extract one hit's JSON from a valid response, however deeply nested. Null for null input."""

    @F.arrow_udf("string")
    def extract_hit_json(responses: pa.Array, positions: pa.Array) -> pa.Array:
        cached_load = lru_cache(1)(json_text.load)
        raw_hits = [None] * len(responses)
        sys.setrecursionlimit(json_text.RECURSION_LIMIT)
        for row_index in (
            responses.is_valid().to_numpy(zero_copy_only=False).nonzero()[0]
        ):
            hits = cached_load(responses[row_index].as_py())["hits"]["hits"]
            raw_hits[row_index] = json_text.dump(hits[positions[row_index].as_py()])
        return pa.array(raw_hits, pa.string())

    return extract_hit_json(response, position)


def _hits_as_text(response: str | None) -> Iterator[tuple]:
    """Parse hits in Python, as Spark would reformat numbers and change the types a target infers."""
    hits_object = (json_text.load_object(response) or {}).get("hits")
    hits = hits_object.get("hits") if isinstance(hits_object, dict) else None
    if not isinstance(hits, list):
        yield None, None, 0, "bad_response", response
        return
    for position, hit in enumerate(hits):
        doc_id, body = (
            (hit.get(ID), hit.get(SOURCE)) if isinstance(hit, dict) else (None, None)
        )
        if not isinstance(doc_id, str):
            yield None, None, position, "missing_id", json_text.dump(hit)
        elif not isinstance(body, dict):
            yield json_text.storable(
                doc_id
            ), None, position, "missing_source", json_text.dump(hit)
        else:
            yield json_text.storable(doc_id), json_text.dump(body), position, None, None
