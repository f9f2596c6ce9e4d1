"""Pagination and sampling for collections. Ties are broken by key, so results are deterministic."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshelve.columns import ID, quoted
from reshelve.operators.lookup import Lookup
from reshelve.operators.running import number_rows
from reshelve.session import materialize

# Pages that end within this many rows use a top-k query, which merges keys in a single task.
MAX_TOP_K = 10_000
# Leading hex digits of a digest used as its bucket id, giving 4096 buckets per group.
DIGEST_PREFIX_LENGTH = 3


@dataclass(frozen=True, eq=False)
class Page:
    """A page request with a zero-based `number`, ordered by `sort` and then by key."""

    number: int
    size: int
    sort: Sequence[Column | str] = ()

    def __post_init__(self):
        if self.number < 0 or self.size < 1:
            raise ValueError(f"there is no page {self.number} of size {self.size}")

    @property
    def offset(self) -> int:
        return self.number * self.size


def take_page(
    documents: DataFrame,
    page: Page,
    key: Sequence[str] = (ID,),
    rank: str | None = None,
) -> DataFrame:
    """Return one page of documents.

    If `rank` is set, prepend a column of that name with each document's 1-based global rank.
    Only keys and sort columns are sorted; the full documents are then joined back by key.
    """
    page_keys = _get_page_keys(documents, page, key)
    is_small = page.size <= MAX_TOP_K
    page_df = documents.join(
        F.broadcast(page_keys) if is_small else page_keys, list(key)
    )
    columns = [quoted(name) for name in documents.columns]
    if rank is None:
        return page_df.select(columns)
    ranked = page_df.select(F.col("_place").alias(rank), *columns).orderBy(rank)
    # The limit removes no rows. It turns the sort into a top-k, which avoids a sampling pass.
    return ranked.limit(page.size) if is_small else ranked


def page_bounds(
    documents: DataFrame, group_cols: Sequence[str], size: int, n_bytes: Column
) -> DataFrame:
    """Paginate each group by id and return each page's id range, document count and byte size."""
    numbered = number_rows(
        documents.select(*group_cols, ID, n_bytes.alias("_bytes")),
        group_cols,
        [ID],
        "_place",
    )
    return numbered.groupBy(
        *group_cols, F.expr(f"_place DIV {Page(0, size).size}").alias("page_no")
    ).agg(
        F.min(ID).alias("first_id"),
        F.max(ID).alias("last_id"),
        F.count("*").alias("n_docs"),
        F.zeroifnull(F.sum("_bytes")).alias("n_bytes"),
    )


def stratified_sample(
    documents: DataFrame, group_cols: Sequence[str], one_in: int
) -> DataFrame:
    """From each group of n documents, select the ceil(n / one_in) with the lowest MD5 of the id.

    Digests are uniformly distributed, so their prefixes split any group into balanced buckets.
    Bucket counts identify the bucket containing each group's cutoff, and only that one is ranked.
    The documents are then filtered against their group's cutoff digest.
    """
    if one_in < 1:
        raise ValueError(f"cannot take one document in {one_in}")
    keyed = documents.withColumns(
        {"_group": F.struct(*group_cols), "_place": F.struct(F.md5(ID), ID)}
    )
    digests = keyed.select(
        "_group", "_place", F.md5(ID).substr(1, DIGEST_PREFIX_LENGTH).alias("_bucket")
    )
    cutoff_buckets = (
        digests.groupBy("_group", "_bucket")
        .agg(F.count("*").alias("n"))
        .selectExpr(
            "*",
            f"""(sum(n) OVER (PARTITION BY _group) + {one_in - 1}) DIV {one_in}
                - (sum(n) OVER (PARTITION BY _group ORDER BY _bucket) - n) AS still_wanted""",
        )
        .where("still_wanted BETWEEN 1 AND n")
    )
    cutoffs = (
        digests.join(cutoff_buckets, ["_group", "_bucket"])
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY _group, _bucket ORDER BY _place) AS nth",
        )
        .where("nth = still_wanted")
        .select("_group", "_place")
    )
    cutoff_lookup = Lookup(materialize(cutoffs, "sample-limits"), ["_group"])
    sample = cutoff_lookup.attach(keyed, "_last").where("_place <= _last._place")
    return sample.drop("_group", "_place", "_last")


def _get_page_keys(documents: DataFrame, page: Page, key: Sequence[str]) -> DataFrame:
    order_cols = [*page.sort, *key]
    end = page.offset + page.size
    if end <= MAX_TOP_K:
        rank = F.row_number().over(Window.orderBy(*order_cols)).cast("long")
        ranked_keys = (
            documents.orderBy(*order_cols).limit(end).select(*key, rank.alias("_place"))
        )
    else:
        # These ids follow the sort order but have gaps, so renumber them consecutively.
        row_id = F.monotonically_increasing_id().alias("_at")
        sorted_keys = materialize(
            documents.orderBy(*order_cols).select(*key, row_id), "page-order"
        )
        ranked_keys = number_rows(sorted_keys, [], ["_at"], "n").selectExpr(
            *key, "n + 1 AS _place"
        )
    return ranked_keys.where(F.col("_place").between(page.offset + 1, end))
