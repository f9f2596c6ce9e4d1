"""A store of collections and aliases that share a root folder and file format."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.columns import ID, document_schema
from reshelve.errors import MissingCollectionError
from reshelve.functions.json_text import (
    UNLIMITED_STRING_OPTIONS,
    TIMESTAMP_FORMAT_OPTIONS,
)
from reshelve.session import scratch_folder
from reshelve.storage.collection import Collection
from reshelve.storage.files import Folder, VersionFiles

# By default, Spark reads very long JSON strings and malformed records as null.
JSON_OPTIONS = {
    **TIMESTAMP_FORMAT_OPTIONS,
    **UNLIMITED_STRING_OPTIONS,
    "mode": "FAILFAST",
}
# File systems limit names to 255 bytes.
MAX_FOLDER_NAME = 200

_ROUTE, _ROUTE_NAME = "routed_to", "_route_name"


class Store:
    """A document store. The source and target of a migration may be in different stores."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.format = format
        self.options = {**(JSON_OPTIONS if format == "json" else {}), **(options or {})}

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        label: str,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> Store:
        """Create an empty store in the cluster's shared scratch space."""
        return cls(spark, scratch_folder(spark, label), format, options)

    def collection(self, name: str) -> Collection:
        folder = f"collections/{_sanitize_folder_name(name)}"
        return Collection(
            self.spark, self.root, folder, name, self.format, self.options
        )

    def alias(self, name: str) -> Alias:
        return Alias(self, name)

    def collection_names(self) -> list[str]:
        return self._names("collections", "/versions")

    def alias_names(self) -> list[str]:
        return self._names("aliases", "")

    def describe(self, name: str) -> dict:
        """Return the schema, key, settings and aliases of a collection."""
        version = self.collection(name).version()
        return {
            "schema": version.schema,
            "key": version.key,
            "settings": version.settings,
            "aliases": [
                alias
                for alias in self.alias_names()
                if name in self.alias(alias).members()
            ],
        }

    def save(
        self,
        name: str,
        documents: DataFrame,
        key: Sequence[str] = (ID,),
        settings: Mapping[str, object] | None = None,
    ) -> Collection:
        """Overwrite a collection with `documents`, creating it if needed."""
        collection = self.collection(name)
        collection.create(document_schema(documents), key, settings)
        collection.replace(documents)
        return collection

    def route(
        self, documents: DataFrame, route_col: str, key: Sequence[str] = (ID,)
    ) -> list[str]:
        """Upsert each document into the collection named by `route_col`, which must not be null.

        Writes all collections in one pass without a shuffle, regardless of skew, and creates any
        that are missing. Returns the names of the collections that received documents.
        """
        folder = f"{self.root.path}/routed/{uuid.uuid4().hex}"
        null_error = F.raise_error(
            F.lit(f"a document has no {route_col} to be routed by")
        )
        routed_df = documents.withColumn(
            _ROUTE, F.coalesce(F.sha2(route_col, 256), null_error)
        )
        routed_df = routed_df.withColumnRenamed(route_col, _ROUTE_NAME)
        routed_df.write.partitionBy(_ROUTE).save(folder, self.format, **self.options)

        schema = documents.drop(route_col).schema
        names = []
        written_df = self.spark.read.load(
            folder, self.format, routed_df.schema, **self.options
        )
        for digest, name in (
            written_df.select(_ROUTE, _ROUTE_NAME).distinct().toLocalIterator()
        ):
            self.collection(name).attach(f"{folder}/{_ROUTE}={digest}", schema, key)
            names.append(name)
        return sorted(names)

    def read(self, names: Sequence[str], label_col: str = "member") -> DataFrame:
        """Union several collections, with the collection name in a leading `label_col` column."""
        if not names:
            raise MissingCollectionError("there is no collection to read")
        labelled_dfs = [
            self.collection(name).read().select(F.lit(name).alias(label_col), "*")
            for name in names
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
        )

    def _names(self, subfolder: str, versions_suffix: str) -> list[str]:
        """List collection or alias names, resolving hashed ones from their first version file."""
        return sorted(
            (
                unquote(folder[1:])
                if folder.startswith("@")
                else VersionFiles(
                    self.root, f"{subfolder}/{folder}{versions_suffix}"
                ).read(1)["name"]
            )
            for folder in self.root.names(subfolder)
        )


class Alias:
    """A named set of collections. Membership changes are atomic for readers."""

    def __init__(self, store: Store, name: str):
        self.store = store
        self.name = name
        self._versions = VersionFiles(
            store.root, f"aliases/{_sanitize_folder_name(name)}"
        )

    def members(self) -> list[str]:
        return self._members(self._versions.last_number())

    def read(self, label_col: str = "member") -> DataFrame:
        return self.store.read(self.members(), label_col)

    def update(self, add: Iterable[str] = (), remove: Iterable[str] = ()) -> None:
        """Add and remove members atomically. `add` takes precedence over `remove`."""
        add = set(add)
        missing = sorted(
            name for name in add if not self.store.collection(name).exists()
        )
        if missing:
            raise MissingCollectionError(
                f"alias {self.name!r} cannot point at {missing}"
            )
        number = self._versions.last_number()
        old_members = self._members(number)
        new_members = sorted(set(old_members) - set(remove) | add)
        if new_members != old_members:
            self._versions.publish(
                number + 1, {"name": self.name, "members": new_members}
            )

    def switch(self, source: str, target: str) -> None:
        """Repoint the alias from `source` to `target`, leaving other members unchanged."""
        self.update(add=[target], remove=[source])

    def _members(self, number: int) -> list[str]:
        return self._versions.read(number)["members"] if number else []


def _sanitize_folder_name(name: str) -> str:
    """Encode any string, even '' or '..', as a safe folder name, since names may come from data."""
    encoded = "@" + quote(name, safe="")
    return (
        encoded
        if len(encoded) <= MAX_FOLDER_NAME
        else hashlib.sha256(name.encode()).hexdigest()
    )
