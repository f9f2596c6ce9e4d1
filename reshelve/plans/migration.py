"""A migration: select documents, transform them, and write the results to a target by id."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reshelve.columns import (
    CLAIMS,
    IS_EMPTY,
    IS_FIRST,
    ID,
    ORIGIN,
    POSITION,
    RAW,
    REJECT_REASON,
    SEQ,
    SOURCE,
    body_schema,
    document_schema,
    quoted,
)
from reshelve.functions import json_text, nested, schemas
from reshelve.operators import replay, results, schemaless, verbs
from reshelve.operators.lookup import KeySet
from reshelve.operators.paging import Page, take_page
from reshelve.operators.skew import salted_join
from reshelve.session import materialize
from reshelve.storage.collection import Collection
from reshelve.storage.version import Version

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Report:
    """Document and change counts for a migration run.

    `matched` source documents were either `processed` or, if they had no result, `dropped`. The
    `emitted` results were `rejected`, `superseded` by another with the same id, or `written`.
    """

    matched: int
    processed: int
    dropped: int
    emitted: int
    rejected: int
    superseded: int
    written: int


@dataclass(frozen=True, kw_only=True, eq=False)
class Migration:
    """A migration definition. It is stateless, so it can be run any number of times.

    where: filter on the source documents; selects all by default.
    page: select only one page of the matching documents.
    fields: pass only these dotted paths to the transform.
    transform: a function from documents to results, built from column expressions,
        `operators.results` or `operators.callbacks`. It must change ids only through those
        operators. Rows it filters out directly are skipped too, but are not counted. If it
        produces duplicate ids, as a join may, the run fails and changes nothing.
    action: how results are written; see `operators.verbs`.
    keep_empty: write empty results as blank documents, instead of dropping them.
    schema_patch: merged into the result and target schemas. Results that do not conform are
        rejected. For schemaless results it becomes the entire schema.
    repair: let an update replace a stored body that is not a JSON object, instead of failing.
    provenance: additional columns for every written or rejected row. After a split they can
        reference `_origin` and `_position`.
    """

    where: Column | str | None = None
    page: Page | None = None
    fields: Sequence[str] | None = None
    transform: Transform | None = None
    action: str = "index"
    keep_empty: bool = False
    schema_patch: StructType | str | None = None
    repair: bool = False
    provenance: Mapping[str, Column] = field(default_factory=dict)

    def __post_init__(self):
        verbs.check_action(self.action)
        if self.transform is not None and not callable(self.transform):
            raise TypeError(
                f"the transform must be callable, but is {self.transform!r}"
            )

    def select(
        self, source: Collection | DataFrame, key: Sequence[str] = (ID,)
    ) -> DataFrame:
        """Return the transform's input: the source after filtering, paging and projection."""
        documents = source.read() if isinstance(source, Collection) else source
        if self.where is not None:
            documents = documents.where(self.where)
        if self.page is not None:
            documents = take_page(documents, self.page, key)
        if self.fields is not None:
            documents = nested.select_fields(documents, self.fields, key)
        return documents

    def run(
        self,
        source: Collection | DataFrame,
        target: Collection,
        progress: Mapping[str, object] | None = None,
        *,
        stage: bool = False,
    ) -> Report:
        """Migrate into `target`, which must exist and may be the source itself.

        Documents, rejects and counts are produced in one pass, so the transform runs once. The
        target changes only if the whole run succeeds. `progress` is committed with the result.
        With `stage`, the changes are stored as is, one per id, to be applied elsewhere.
        """
        base_version = target.version()
        key = base_version.key
        selected = self.select(source, base_version.key)
        changes = _resolve_key_collisions(
            self._results(selected, key), key, self.action
        )
        if self.schema_patch is not None:
            base_version = target.altered(base_version, document_schema(changes))
        preserves_ids = ORIGIN not in changes.columns
        if self.action != "index" and not stage:
            is_update = self.action == "update" and preserves_ids
            stored = (
                read_affected_documents(target, base_version, selected)
                if is_update
                else target.read(base_version)
            )
            changes = verbs.apply_action(changes, stored, key, self.action, self.repair)

        observation = Observation()
        df = changes.observe(observation, *_build_count_metrics(changes))
        if IS_EMPTY in df.columns:
            df = df.where(f"NOT {IS_EMPTY}")
        df = df.withColumns(dict(self.provenance)).drop(IS_EMPTY, IS_FIRST, CLAIMS)
        is_plain_copy = isinstance(source, Collection) and self.transform is None
        target.upsert(
            df,
            progress,
            onto=base_version,
            check_keys=preserves_ids and not is_plain_copy,
        )
        if progress is None:
            # Multi-step runs skip compaction, which would rewrite the whole target at each step.
            target.compact(only_if_costly=True)
        report = Report(**observation.get)
        target.report("migration", asdict(report))
        return report

    def dry_run(
        self, source: Collection | DataFrame, target: Collection | None = None
    ) -> DataFrame:
        """Return the `Report` metrics as one row, without writing. `index` needs no target."""
        key = target.version().key if target else (ID,)
        df = self._results(self.select(source, key), key)
        changes = _resolve_key_collisions(
            df.drop(*body_schema(df, key).names), key, self.action
        )
        if self.action != "index":
            if target is None:
                raise ValueError(f"what {self.action!r} does depends on the target")
            changes = verbs.reject_conflicts(changes, target.read(), key, self.action)
        return changes.agg(*_build_count_metrics(changes))

    def _results(self, documents: DataFrame, key: Sequence[str]) -> DataFrame:
        df = documents if self.transform is None else self.transform(documents)
        if self.schema_patch is not None:
            df = _apply_patch(df, schemas.as_schema(self.schema_patch), key)
        return results.nullify_empty_results(df, key) if self.keep_empty else df


def read_affected_documents(
    target: Collection, version: Version, changes: DataFrame
) -> DataFrame:
    """Read stored documents to join with `changes`, avoiding a full shuffle for small batches."""
    if all(part.buckets for part in version.base):
        return target.read(version)
    return target.read(version, KeySet(changes.select(*version.key)).keys)


def _apply_patch(df: DataFrame, patch: StructType, key: Sequence[str]) -> DataFrame:
    if body_schema(df, key).names == [SOURCE]:
        return schemaless.apply_schema(df, patch, key)
    schema = schemas.merge_schemas(document_schema(df), patch)
    mismatch_reason = F.concat(
        F.lit("wrong_type:"), schemas.first_type_mismatch(df, schema)
    )
    body = F.to_json(
        F.struct(*map(quoted, body_schema(df, key).names)),
        json_text.TIMESTAMP_FORMAT_OPTIONS,
    )
    validated = results.reject(df, mismatch_reason).withColumn(
        RAW, F.when(F.isnotnull(REJECT_REASON), body)
    )
    return schemas.conform_to_schema(validated, schema)


def _resolve_key_collisions(
    df: DataFrame, key: Sequence[str], action: str
) -> DataFrame:
    """Combine results with the same new id, as if written in order of source id and position.

    Dropped and rejected rows pass through as single-row groups, falling back to their source id
    if they have no id. Only the first create for each id is accepted; the rest are rejected.
    """
    if ORIGIN not in df.columns:
        return df
    order_by = F.struct(ORIGIN, POSITION)
    if action == "create":
        df = _reject_duplicate_creates(materialize(df, "results"), key, order_by)
    elif action == "update" and body_schema(df, key).names == [SOURCE]:
        df = _with_merged_updates(materialize(df, "results"), key, order_by)
    df = df.withColumns(
        {
            ID: F.coalesce(ID, ORIGIN),
            IS_FIRST: F.expr(f"int({_value(df, IS_FIRST, 'true')})"),
            "_aside": F.when(~_is_change(df), order_by),
        }
    )
    return verbs.collapse(df, [*key, "_aside"], order_by, action, sums=[IS_FIRST]).drop(
        "_aside"
    )


def _reject_duplicate_creates(
    df: DataFrame, key: Sequence[str], order_by: Column
) -> DataFrame:
    with_bounds = _with_collision_bounds(df, key, order_by)
    return results.reject(
        with_bounds, F.when(order_by > F.col("_rivals.first"), "exists")
    ).drop("_rivals")


def _with_merged_updates(
    df: DataFrame, key: Sequence[str], order_by: Column
) -> DataFrame:
    """Deep-merge schemaless updates that share an id, and put the result in the last update."""
    with_bounds = _with_collision_bounds(df, key, order_by)
    colliding_updates = with_bounds.where(
        _is_change(df) & F.isnotnull("_rivals")
    ).withColumn(SEQ, order_by)
    join_keys = [*key, ORIGIN, POSITION]
    merged_updates = replay.merge_updates_by_key(
        colliding_updates.select(*key, "_rivals.last.*", SEQ, SOURCE), join_keys
    )
    joined = df.join(
        merged_updates.withColumnRenamed(SOURCE, "_joint"), join_keys, "left"
    )
    return joined.withColumn(SOURCE, F.coalesce("_joint", SOURCE)).drop("_joint")


def _with_collision_bounds(
    df: DataFrame, key: Sequence[str], order_by: Column
) -> DataFrame:
    """Add `_rivals`: the `first` and `last` `order_by` values for keys with multiple changes."""
    duplicate_keys = (
        df.where(_is_change(df))
        .groupBy(*key)
        .agg(
            F.struct(
                F.min(order_by).alias("first"), F.max(order_by).alias("last")
            ).alias("_rivals")
        )
        .where("_rivals.first != _rivals.last")
    )
    return salted_join(df, duplicate_keys, key, [ORIGIN, POSITION])


def _is_change(df: DataFrame) -> Column:
    return F.expr(
        f"NOT {_value(df, IS_EMPTY, 'false')} AND {_value(df, REJECT_REASON, 'NULL')} IS NULL"
    )


def _build_count_metrics(changes: DataFrame) -> list[Column]:
    n_matched = f"zeroifnull(sum(bigint({_value(changes, IS_FIRST, '1')})))"
    n_results = f"zeroifnull(sum({_value(changes, CLAIMS, '1')}))"
    n_dropped = f"count_if({_value(changes, IS_EMPTY, 'false')})"
    n_rejected = f"count({_value(changes, REJECT_REASON, 'NULL')})"
    metrics = {
        "matched": n_matched,
        "processed": f"{n_matched} - {n_dropped}",
        "dropped": n_dropped,
        "emitted": f"{n_results} - {n_dropped}",
        "rejected": n_rejected,
        "superseded": f"{n_results} - count(1)",
        "written": f"count(1) - {n_dropped} - {n_rejected}",
    }
    return [F.expr(f"{sql} AS {name}") for name, sql in metrics.items()]


def _value(df: DataFrame, column: str, default: str) -> str:
    """Return SQL for a metadata column, or `default` if the transform did not add it."""
    return column if column in df.columns else default
