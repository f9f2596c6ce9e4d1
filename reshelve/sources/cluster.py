"""REST client for a live search cluster, for use from concurrent Spark tasks."""

import json
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.columns import ACTION, ID
from reshelve.errors import ClusterError
from reshelve.functions.schemas import as_schema
from reshelve.session import materialize
from reshelve.sources import batches, bulk

# Sends (method, path, body) and returns (HTTP status, response text).
Transport = Callable[[str, str, str | None], tuple[int, str]]

# HTTP statuses that indicate throttling or a transient failure.
RETRYABLE_STATUSES = (429, 502, 503, 504)
# Index settings that the cluster assigns itself and rejects in requests.
SERVER_ASSIGNED_SETTINGS = ("creation_date", "provided_name", "uuid", "version")

_SCROLL_ENDPOINT = "/_search/scroll"


@dataclass(frozen=True)
class HttpTransport:
    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 120

    def __call__(self, method: str, path: str, body: str | None) -> tuple[int, str]:
        content_type = (
            "application/x-ndjson" if path.endswith("/_bulk") else "application/json"
        )
        request = urllib.request.Request(
            self.url.rstrip("/") + path,
            data=None if body is None else body.encode(),
            headers={"Content-Type": content_type, **self.headers},
            method=method,
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode()
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode()


@dataclass(frozen=True)
class SearchIndex:
    """Client for one search index. Transient failures are retried with exponential backoff."""

    transport: Transport
    name: str
    attempts: int = 8
    first_pause_seconds: float = 0.5

    def exists(self) -> bool:
        return self._request("HEAD", self._path(), may_lack=True) is not None

    def features(self) -> dict:
        """Return the index's mappings, settings and aliases."""
        return json.loads(self._request("GET", self._path()))[self.name]

    def create(self, features: Mapping) -> bool:
        """Create the index unless it exists, and return whether it was created.

        Applies the mappings and settings in `features`. Aliases are moved later by `take_alias`.
        """
        if self.exists():
            return False
        index_settings = features.get("settings", {}).get("index", {})
        settings = {
            name: value
            for name, value in index_settings.items()
            if name not in SERVER_ASSIGNED_SETTINGS
        }
        definition = {
            "mappings": features.get("mappings", {}),
            "settings": {"index": settings},
        }
        self._request("PUT", self._path(), definition)
        return True

    def put_mapping(self, mapping: dict) -> None:
        self._request("PUT", self._path("/_mapping"), mapping)

    def take_alias(self, alias: str, source: "SearchIndex") -> None:
        """Move an alias from `source` to this index, atomically if both are in the same cluster."""
        add = [{"add": {"index": self.name, "alias": alias}}]
        remove = []
        is_same_cluster = source.transport == self.transport
        is_same_index = is_same_cluster and source.name == self.name
        if alias in source.features().get("aliases", ()) and not is_same_index:
            remove.append({"remove": {"index": source.name, "alias": alias}})
        self._request(
            "POST", "/_aliases", {"actions": add + remove if is_same_cluster else add}
        )
        if remove and not is_same_cluster:
            source._request("POST", "/_aliases", {"actions": remove})

    def scan(
        self,
        spark: SparkSession,
        slices: int,
        query: Mapping | None = None,
        page_size: int = 500,
        keep_alive: str = "30s",
    ) -> DataFrame:
        """Fetch all matching documents with a sliced scroll, as pages for `sources.scroll`.

        Pages are materialized as they arrive, so a slow transform cannot cause a cursor to expire.
        A slice that still loses its cursor restarts, and only its last, complete attempt is
        returned. `query` is a query clause, or a full request body with the clause under `query`.
        """
        base_request = (
            query if "query" in (query or {}) else {"query": query or {"match_all": {}}}
        )
        schema = as_schema("scan_id long, attempt long, page_no long, response string")

        def fetch_slices(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for slice_id in (
                n for batch in record_batches for n in batch.column(0).to_pylist()
            ):
                request = {"sort": ["_doc"], **base_request, "size": page_size}
                if slices > 1:
                    request["slice"] = {"id": slice_id, "max": slices}
                for page in self._slice_pages(request, keep_alive):
                    yield pa.record_batch(
                        [[value] for value in (slice_id, *page)], schema.names
                    )

        pages = materialize(
            spark.range(0, slices, 1, slices).mapInArrow(fetch_slices, schema), "scan"
        )
        latest_attempts = pages.groupBy("scan_id").agg(
            F.max("attempt").alias("attempt")
        )
        return pages.join(
            F.broadcast(latest_attempts), ["scan_id", "attempt"]
        ).selectExpr(
            f"page_no * {slices} + scan_id AS response_id",
            "scan_id",
            "page_no",
            "response",
        )

    def send(
        self, documents: DataFrame, action: str = "index", batch_size: int = 500
    ) -> DataFrame:
        """Write documents in bulk requests. See `batches.send_in_batches` for the result."""
        changes = documents.withColumn(ACTION, F.lit(action))
        encoded = changes.select(ID, bulk.encode_changes(changes).alias("lines"))
        return batches.send_in_batches(encoded, self._send_batch, batch_size, action)

    def _slice_pages(
        self, request: dict, keep_alive: str
    ) -> Iterator[tuple[int, int, str]]:
        """Yield (attempt, page number, response) until an attempt has fetched every document."""
        for attempt in self._tries():
            text = self._request(
                "POST", self._path(f"/_search?scroll={keep_alive}"), request
            )
            page_no = n_fetched = 0
            while text is not None:
                yield attempt, page_no, text
                page = json.loads(text)
                cursor = {"scroll_id": page["_scroll_id"]}
                hits = page["hits"]["hits"]
                total = page["hits"]["total"]
                if not hits:
                    self._request("DELETE", _SCROLL_ENDPOINT, cursor, may_lack=True)
                    # A failed shard or a retried request can make a cursor skip documents.
                    if n_fetched == (
                        total["value"] if isinstance(total, dict) else total
                    ):
                        return
                    break
                page_no = page_no + 1
                n_fetched = n_fetched + len(hits)
                scroll_request = cursor | {"scroll": keep_alive}
                text = self._request(
                    "POST", _SCROLL_ENDPOINT, scroll_request, may_lack=True
                )
        raise ClusterError(
            f"no complete scan of {self.name!r} in {self.attempts} attempts"
        )

    def _send_batch(self, batch: Sequence[batches.Change]) -> list[int]:
        """Send a batch, retrying only the items that fail with a retryable status."""
        statuses, pending = [0] * len(batch), range(len(batch))
        for _ in self._tries():
            payload = "".join(batch[i].body["lines"] + "\n" for i in pending)
            responses = json.loads(
                self._request("POST", self._path("/_bulk"), payload)
            )["items"]
            for i, response in zip(pending, responses, strict=True):
                statuses[i] = response[batch[i].action]["status"]
            pending = [i for i in pending if statuses[i] in RETRYABLE_STATUSES]
            if not pending:
                break
        return statuses

    def _request(
        self,
        method: str,
        path: str,
        body: dict | str | None = None,
        may_lack: bool = False,
    ) -> str | None:
        """Send a request and return the response text, or None on a 404 if `may_lack` is set."""
        body = json.dumps(body) if isinstance(body, dict) else body
        for _ in self._tries():
            try:
                status, text = self.transport(method, path, body)
            except (OSError, HTTPException) as error:
                status, text = HTTPStatus.SERVICE_UNAVAILABLE, str(error)
            if status not in RETRYABLE_STATUSES:
                break
        if status == HTTPStatus.NOT_FOUND and may_lack:
            return None
        if not 200 <= status < 300:
            raise ClusterError(f"{method} {path} failed with {status}: {text}")
        return text

    def _tries(self) -> Iterator[int]:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(
                    self.first_pause_seconds
                    * 2 ** (attempt - 1)
                    * random.uniform(0.5, 1.5)
                )
            yield attempt

    def _path(self, suffix: str = "") -> str:
        return f"/{quote(self.name, safe='')}{suffix}"
