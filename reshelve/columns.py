"""Reserved column names.

A typed document is a row with `ID` and one column per top-level field. A schemaless document
stores its body as a JSON string in `SOURCE`. Metadata columns are propagated from the transform
step to the write step and are never persisted as part of the document.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ID = "_id"
SOURCE = "_source"

# A dump of multiple schemaless collections is keyed by collection and ID.
COLLECTION_KEY = ("_index", "_type")
DUMP_KEY = (*COLLECTION_KEY, ID)

# A change feed adds a sequence number and a write action to the document columns.
SEQ = "seq"
ACTION = "bulk_action"

ORIGIN = "_origin"  # source document ID, present once a transform assigns new IDs
POSITION = (
    "_position"  # index of a child within its parent, -1 if the document was not split
)
IS_FIRST = "_first"  # true for exactly one output row per source document
IS_EMPTY = "_empty"  # the transform produced no output for this document
REJECT_REASON = "_reason"  # reason the row is quarantined, null for valid rows
RAW = "_raw"  # raw text that failed to convert, for quarantined rows
IS_DELETED = "_deleted"  # tombstone: deletes the stored document with the same key
CLAIMS = "_claims"  # number of changes merged into the row

METADATA_COLUMNS = (
    ORIGIN,
    POSITION,
    IS_FIRST,
    IS_EMPTY,
    REJECT_REASON,
    RAW,
    IS_DELETED,
    CLAIMS,
)


def quoted(name: str) -> str:
    """Backtick-quote a column or field name so dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def document_schema(df: DataFrame) -> StructType:
    """Return the schema of `df` without metadata columns."""
    return StructType(
        [field for field in df.schema if field.name not in METADATA_COLUMNS]
    )


def body_schema(df: DataFrame, key: Sequence[str] = (ID,)) -> StructType:
    """Return the schema of `df` without key and metadata columns."""
    return StructType([field for field in document_schema(df) if field.name not in key])
