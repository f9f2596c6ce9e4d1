"""Run migrations defined by configuration, such as a JSON file or a table row."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reshelve.columns import IS_EMPTY, REJECT_REASON, SOURCE
from reshelve.errors import SchemaConflictError, UnsupportedQueryError
from reshelve.functions import json_text, search_queries
from reshelve.operators import body_queries, callbacks, mappings, schemaless, verbs
from reshelve.operators.paging import Page
from reshelve.plans.migration import Migration, Report, Transform
from reshelve.storage.collection import Collection
from reshelve.storage.store import Store
from reshelve.storage.version import Version


@dataclass(frozen=True, kw_only=True)
class Plan:
    """Settings for one copy job. They are validated by `run_plan`, not on construction.

    Without `with_scroll`, a valid `page_no` and `page_size` select one page. `search_query` and
    `mapping_patch` are JSON strings. Type names apply only to collections with a `_type` column.
    `batch_size` is accepted but ignored, as files need no batching. With `record_plan_id`, written
    and rejected documents get a `plan_id` column. For `repair`, see `Migration`.
    """

    plan_id: int | None = None
    from_host: str | None = None
    to_host: str | None = None
    from_index: str | None = None
    from_type: str | None = None
    to_index: str | None = None
    to_type: str | None = None
    bulk_action: str | None = "index"
    batch_size: int | None = None
    with_scroll: bool | None = None
    page_no: int | None = None
    page_size: int | None = None
    keep_empty: bool | None = None
    alias_name: str | None = None
    mapping_patch: str | None = None
    search_query: str | None = None
    record_plan_id: bool = False
    repair: bool = False

    @property
    def page(self) -> Page | None:
        if (
            self.with_scroll
            or self.page_no is None
            or self.page_no < 0
            or (self.page_size or 0) < 1
        ):
            return None
        return Page(self.page_no, self.page_size)


@dataclass(frozen=True)
class PlanOutcome:
    """The result of running a plan.

    `status` is 'done', or the reason the plan was rejected: 'invalid', 'bad_action',
    'bad_callback', 'no_target', 'bad_query' or 'bad_patch'.
    """

    status: str
    report: Report | None = None


def run_plan(
    plan: Plan,
    source_store: Store,
    target_store: Store | None = None,
    callback: callbacks.Callback | None = None,
    result_schema: StructType | str | None = None,
) -> PlanOutcome:
    """Validate a plan, migrate its documents, then patch the target's mapping and move the alias.

    `callback` may change, drop or split each document; see `operators.callbacks`. For typed
    documents, its results use `result_schema`, which defaults to the source schema.

    A rejected plan makes no changes and does not raise. A missing source is treated as empty.
    """
    target_store = target_store or source_store
    if not all(
        (plan.from_host, plan.from_index, plan.from_type, plan.to_index, plan.to_type)
    ):
        return PlanOutcome("invalid")
    if plan.bulk_action not in verbs.ACTIONS:
        return PlanOutcome("bad_action")
    if callback is not None and not callable(callback):
        return PlanOutcome("bad_callback")
    source = source_store.collection(plan.from_index)
    target = target_store.collection(plan.to_index)
    if not target.exists():
        return PlanOutcome("no_target")
    source_version = (
        source.version() if source.exists() else _empty_version_like(target)
    )
    documents = filter_by_type(source.read(source_version), plan.from_type)
    if "_type" in documents.columns:
        documents = documents.withColumn("_type", F.lit(plan.to_type))
    try:
        report = _build_migration(plan, source_version, callback, result_schema).run(
            documents, target
        )
    except UnsupportedQueryError:
        return PlanOutcome("bad_query")
    except SchemaConflictError:
        if not json_text.load_object(plan.mapping_patch):
            raise
        return PlanOutcome("bad_patch")
    _patch_mappings(plan, source_version, target)
    if plan.alias_name:
        _move_alias(plan, source_store, target_store)
    return PlanOutcome("done", report)


def filter_by_type(documents: DataFrame, type_name: str) -> DataFrame:
    """Return the documents of the given type, or all documents if there is no `_type` column."""
    if "_type" not in documents.columns:
        return documents
    return documents.where(F.col("_type") == type_name)


def _empty_version_like(target: Collection) -> Version:
    version = target.version()
    return Version(0, version.schema, version.key, version.format, version.options)


def _build_migration(
    plan: Plan,
    source_version: Version,
    callback: callbacks.Callback | None,
    result_schema: StructType | str | None,
) -> Migration:
    query = {} if plan.search_query is None else plan.search_query
    if plan.bulk_action == "delete":
        # A request that lacks a query, such as {"size": 5}, must not delete everything.
        search_queries.to_condition(query, source_version.schema)
    apply_callback = partial(
        callbacks.flat_map_documents, callback=callback, key=source_version.key
    )
    if SOURCE in source_version.schema.names:
        request = body_queries.to_request(query)
        fields = None
        schema_patch = None
        transform = partial(
            _transform_bodies,
            request.fields,
            source_version.key,
            callback and apply_callback,
        )
    else:
        request = search_queries.to_request(query, source_version.schema)
        fields = request.fields
        patch = json_text.load_object(plan.mapping_patch)
        schema_patch = (
            mappings.to_schema(patch, like=source_version.schema) if patch else None
        )
        transform = callback and partial(
            apply_callback, schema=result_schema or source_version.schema
        )
    return Migration(
        where=request.where,
        page=plan.page and replace(plan.page, sort=request.sort),
        fields=fields,
        transform=transform,
        action=plan.bulk_action,
        keep_empty=bool(plan.keep_empty),
        schema_patch=schema_patch,
        repair=plan.repair,
        provenance=(
            {"plan_id": F.lit(plan.plan_id).cast("bigint")}
            if plan.record_plan_id
            else {}
        ),
    )


def _transform_bodies(
    fields: Sequence[str] | None,
    key: Sequence[str],
    call: Transform | None,
    documents: DataFrame,
) -> DataFrame:
    documents = documents.select(*key, SOURCE)
    if fields is None:
        return (call or schemaless.pass_objects)(documents)
    projected = body_queries.select_fields(documents, fields, key)
    return call(projected.drop(IS_EMPTY, REJECT_REASON)) if call else projected


def _declared(version: Version) -> dict:
    return json_text.load_object(version.settings.get("mappings")) or {}


def _patch_mappings(plan: Plan, source_version: Version, target: Collection) -> None:
    patch = json_text.load_object(plan.mapping_patch)
    if patch:
        patched_mapping = json_text.merge(
            _declared(source_version).get(plan.from_type), patch, lists_by_position=True
        )
        target.configure(
            mappings=json_text.dump(
                _declared(target.version()) | {plan.to_type: patched_mapping}
            )
        )


def _move_alias(plan: Plan, source_store: Store, target_store: Store) -> None:
    """Move the alias from the source index to the target index.

    The move is not atomic across stores, so the target is added first to ensure that readers can
    always resolve the alias.
    """
    if source_store.root.path == target_store.root.path:
        target_store.alias(plan.alias_name).switch(plan.from_index, plan.to_index)
    else:
        target_store.alias(plan.alias_name).update(add=[plan.to_index])
        source_store.alias(plan.alias_name).update(remove=[plan.from_index])
