"""Compare two copies of a collection and compute the changes needed to sync them.

Values are compared exactly at every nesting level: equality is null-safe and array order matters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from reshelve.columns import ACTION, ID, body_schema, quoted
from reshelve.functions import schemas
from reshelve.functions.json_text import TIMESTAMP_FORMAT_OPTIONS
from reshelve.functions.predicates import any_of
from reshelve.operators.skew import restore_column_order, disable_broadcast


def reconcile(
    source: DataFrame, target: DataFrame, key: Sequence[str] = (ID,)
) -> DataFrame:
    """Return each key's status ('missing', 'extra', 'equal', 'different') and differing fields."""
    joined, schema = _join_source_and_target(source, target, key)
    status = """CASE WHEN _target IS NULL THEN 'missing' WHEN _source IS NULL THEN 'extra'
                     WHEN size(differing_fields) = 0 THEN 'equal' ELSE 'different' END"""
    compared = joined.withColumn("differing_fields", _differing_fields(schema.names))
    return compared.select(*key, F.expr(status).alias("status"), "differing_fields")


def compute_sync_changes(
    source: DataFrame, target: DataFrame, key: Sequence[str] = (ID,)
) -> DataFrame:
    """Return the minimal changes that make `target` equal to `source`, one per differing key.

    An `update` contains only the top-level fields that differ. Updates cannot set a value to
    null, so a change that removes a value is emitted as an `index` of the full body.
    """
    joined, schema = _join_source_and_target(source, target, key)
    source_body = F.col("_source")
    target_body = F.col("_target")
    action = (
        F.when(target_body.isNull(), "create")
        .when(source_body.isNull(), "delete")
        .when(_has_nulled_value(source_body, target_body, schema), "index")
        .otherwise("update")
    )
    value_exprs = [
        f"if({ACTION} = 'update' AND _source.{name} <=> _target.{name}, NULL, _source.{name})"
        f" AS {name}"
        for name in map(quoted, schema.names)
    ]
    changed = joined.where("NOT _source <=> _target").withColumn(ACTION, action)
    return changed.selectExpr(ACTION, *key, *value_exprs)


def diff_elements(
    source: DataFrame,
    target: DataFrame,
    field: str,
    element_key: str,
    key: Sequence[str] = (ID,),
) -> DataFrame:
    """Return the differing elements of the array `field` for documents present on both sides.

    Elements are matched on `element_key` and on `nth`, their occurrence number among elements
    with the same `element_key` value. `_source` and `_target` hold the two versions. The data
    stays partitioned by key after the join, so there is no further shuffle.
    """
    arrays = source.select(*key, F.col(field).alias("_source")).join(
        disable_broadcast(target.select(*key, F.col(field).alias("_target"))), list(key)
    )
    elements = (
        arrays.where("NOT _source <=> _target")
        .selectExpr(*key, "posexplode(array(_source, _target)) AS (_side, _list)")
        .selectExpr(*key, "_side", "posexplode(_list) AS (_place, _element)")
        .where("_element IS NOT NULL")
        .withColumn(element_key, F.col("_element")[element_key])
    )
    nth = F.row_number().over(
        Window.partitionBy(*key, element_key, "_side").orderBy("_place")
    )
    compared_fields = [
        name
        for name in elements.schema["_element"].dataType.names
        if name != element_key
    ]
    difference = """CASE WHEN _target IS NULL THEN 'source_only'
                         WHEN _source IS NULL THEN 'target_only' ELSE 'changed' END"""
    return (
        elements.withColumn("nth", nth)
        .groupBy(*key, element_key, "nth")
        .agg(
            F.expr("first(_element) FILTER (WHERE _side = 0) AS _source"),
            F.expr("first(_element) FILTER (WHERE _side = 1) AS _target"),
        )
        .where("NOT _source <=> _target")
        .withColumns(
            {
                "difference": F.expr(difference),
                "differing_fields": _differing_fields(compared_fields),
            }
        )
    )


def group_checksums(documents: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute the document `count` and `digest` of each group.

    The digest is derived from sums of 120 hash bits per document. Sums are order-independent and
    support partial aggregation, so only one small row per group and task is shuffled.
    """
    row_json = F.to_json(
        F.struct(*map(quoted, sorted(documents.columns))), TIMESTAMP_FORMAT_OPTIONS
    )
    hash_sums = [
        f"sum(CAST(conv(substr(_hash, {start}, 15), 16, 10) AS DECIMAL(28, 0)))"
        for start in (1, 16)
    ]
    return (
        documents.select(*group_columns, F.md5(row_json).alias("_hash"))
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("count"),
            F.expr(f"md5(concat_ws(':', {', '.join(hash_sums)})) AS digest"),
        )
    )


def compare_checksums(
    source: DataFrame, target: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compare two `group_checksums` results and flag the groups that are in sync."""
    unioned = source.withColumn("_side", F.lit(0)).unionByName(
        target.withColumn("_side", F.lit(1))
    )
    paired = unioned.groupBy(*group_columns).agg(
        F.expr("sum(if(_side = 0, count, 0)) AS source_count"),
        F.expr("sum(if(_side = 1, count, 0)) AS target_count"),
        F.expr("max(if(_side = 0, digest, NULL)) AS source_digest"),
        F.expr("max(if(_side = 1, digest, NULL)) AS target_digest"),
    )
    return paired.withColumn("in_sync", F.expr("source_digest <=> target_digest"))


def checksums_match(source: DataFrame, target: DataFrame) -> bool:
    """Return whether both sides have the same checksum, without shuffling any documents."""
    schema = schemas.extend(source.schema, target.schema)
    checksums = [
        group_checksums(schemas.widen_schema(df, schema), []) for df in (source, target)
    ]
    return compare_checksums(*checksums, []).first().in_sync


def select_newer_documents(
    source: DataFrame, target: DataFrame, version: str, key: Sequence[str] = (ID,)
) -> DataFrame:
    """Return the source documents that are missing from `target` or have a newer `version`."""
    target_versions = target.select(*key, F.struct(version).alias("_held"))
    newer = source.join(target_versions, list(key), "left").where(
        _is_newer(F.struct(version), F.col("_held"))
    )
    return restore_column_order(newer, source)


def get_upsert_outcomes(
    source: DataFrame, target: DataFrame, version: str, key: Sequence[str] = (ID,)
) -> DataFrame:
    """Return the per-key outcome of upserting the result of `select_newer_documents`.

    The outcome is 'added', 'replaced', 'kept' or 'untouched'.
    """
    joined, _ = _join_source_and_target(
        source.select(*key, version), target.select(*key, version), key
    )
    source_version = F.col("_source")
    target_version = F.col("_target")
    outcome = (
        F.when(target_version.isNull(), "added")
        .when(source_version.isNull(), "untouched")
        .when(_is_newer(source_version, target_version), "replaced")
        .otherwise("kept")
    )
    return joined.select(*key, outcome.alias("outcome"))


def _is_newer(source_version: Column, target_version: Column) -> Column:
    """Check whether the target is missing or older than the source.

    Both versions are wrapped in structs, so a null version sorts before any other value.
    """
    return target_version.isNull() | (source_version > target_version)


def _join_source_and_target(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, StructType]:
    """Return the full outer join of the `_source` and `_target` bodies, and their merged schema."""
    schema = schemas.extend(body_schema(source, key), body_schema(target, key))
    body = F.struct(*map(quoted, schema.names))
    left = schemas.widen_schema(source, schema).select(*key, body.alias("_source"))
    right = schemas.widen_schema(target, schema).select(*key, body.alias("_target"))
    return left.join(right, list(key), "full"), schema


def _differing_fields(names: Sequence[str]) -> Column:
    """List the fields that differ between `_source` and `_target`; empty if either is null."""
    field_diffs = [
        F.when(F.expr(f"NOT _source.{quoted(name)} <=> _target.{quoted(name)}"), name)
        for name in names
    ]
    both_present = F.expr("_source IS NOT NULL AND _target IS NOT NULL")
    return F.when(both_present, F.array_compact(F.array(*field_diffs))).otherwise(
        F.array()
    )


def _has_nulled_value(source: Column, target: Column, data_type: DataType) -> Column:
    nested_fields = data_type if isinstance(data_type, StructType) else ()
    return (source.isNull() & target.isNotNull()) | any_of(
        _has_nulled_value(source[field.name], target[field.name], field.dataType)
        for field in nested_fields
    )
