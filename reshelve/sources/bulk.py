"""The bulk format: newline-delimited JSON, with a header line and a body line for each change.

A header looks like `{"index":{"_id":"3"}}`. A delete has no body, and the body of an update is
wrapped as `{"doc":{...}}`.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reshelve.columns import (
    ACTION,
    ID,
    RAW,
    REJECT_REASON,
    SEQ,
    SOURCE,
    body_schema,
    quoted,
)
from reshelve.functions import json_text, variants
from reshelve.functions.nested import evaluate_once, with_computed_column
from reshelve.operators.verbs import ACTIONS

MALFORMED = "malformed"
CHANGES_PER_FILE = 5_000

# Spark pads task numbers to five digits and file numbers to three. Staying well below both limits
# ensures that file names sort in write order.
MAX_WRITERS = 99_999
FILES_PER_WRITER = 100

_JSON_OPTIONS = {
    "timestampFormat": variants.TIME_FORMAT,
    "timestampNTZFormat": variants.TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "true",
    **json_text.UNLIMITED_STRING_OPTIONS,
}


def encode_changes(changes: DataFrame) -> Column:
    """Serialize each change as one or two bulk lines, without a trailing newline."""
    body_columns = body_schema(changes, [ID, SEQ, ACTION]).names
    header = F.expr(f"to_json(map({ACTION}, struct({ID})))")
    if body_columns == [SOURCE]:
        # In valid JSON a line break can only be whitespace between tokens.
        body = F.translate(SOURCE, "\r\n", "  ")
    else:
        body = F.to_json(F.struct(*map(quoted, body_columns)), _JSON_OPTIONS)
    body_line = F.when(
        F.col(ACTION) == "update", F.concat(F.lit('{"doc":'), body, F.lit("}"))
    )
    return F.concat_ws("\n", header, body_line.when(F.col(ACTION) != "delete", body))


def write_files(
    changes: DataFrame,
    folder: str,
    changes_per_file: int = CHANGES_PER_FILE,
    n_changes: int | None = None,
) -> None:
    """Deduplicate valid changes and write them to a new folder, one complete bulk request per file.

    Sorted by name, the files are in `seq` order. They are range-partitioned by `seq` rather than
    by id, so a hot key is spread across writers. Files exceed `changes_per_file` only if there
    would otherwise be too many for their names to sort correctly. If the row count is known, pass
    it as `n_changes` to avoid a scan.
    """
    n_changes = changes.count() if n_changes is None else n_changes
    changes_per_file = max(
        changes_per_file, -(-n_changes // (MAX_WRITERS * FILES_PER_WRITER))
    )
    n_writers = math.ceil(n_changes / (changes_per_file * FILES_PER_WRITER))
    n_writers = max(
        n_writers,
        min(changes.sparkSession.sparkContext.defaultParallelism, MAX_WRITERS),
    )
    (
        changes.select(SEQ, encode_changes(changes).alias("value"))
        .distinct()
        .repartitionByRange(n_writers, SEQ)
        .sortWithinPartitions(SEQ)
        .select("value")
        .write.option("maxRecordsPerFile", changes_per_file)
        .text(folder)
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of bulk files into one row per item, with the source file name in `file`."""
    files = spark.read.text(folder, wholetext=True)
    return decode_requests(
        files.selectExpr("_metadata.file_name AS file", "value AS payload")
    )


def parse_bodies(items: DataFrame, schema: StructType) -> DataFrame:
    """Replace each item's JSON `body` with typed columns."""
    update_body = F.from_json(
        "body", StructType([StructField("doc", schema)]), _JSON_OPTIONS
    )["doc"]
    full_body = F.from_json("body", schema, _JSON_OPTIONS)
    body = F.when(F.col(ACTION) == "update", update_body).otherwise(full_body)
    other_columns = [name for name in items.columns if name != "body"]
    return with_computed_column(items, "body", body).select(*other_columns, "body.*")


def decode_requests(requests: DataFrame, skip_blank_lines: bool = False) -> DataFrame:
    """Explode each `payload` into items with a 1-based `item_no`, action, id and `body` text.

    Empty lines are ignored, as are whitespace-only lines if `skip_blank_lines` is set. A malformed
    request produces one rejected row with `item_no` 0, because its lines cannot be paired reliably.

    Whether a line is a header depends on all preceding lines, since a body may look like one.
    Each line is therefore classified with a one-letter code, and a regular expression over the
    codes pairs headers with bodies. This is linear in the request size and needs no shuffle.
    """
    lines = F.filter(
        F.expr(r"split(replace(payload || '\n', '\r\n', '\n'), '\n')"),
        lambda line: line.rlike(r"\S") if skip_blank_lines else line != "",
    )
    with_lines = with_computed_column(requests, "_lines", lines)
    parsed = variants.with_parsed_json(
        with_lines, "_lines", "_values", wide_integers_as_text=True
    )
    classified = with_computed_column(
        parsed, "_lines", F.zip_with("_lines", "_values", _classify_line)
    )
    # H = header that needs a body, D = delete header, O = other JSON object, X = anything else.
    paired = with_computed_column(
        classified,
        "_roles",
        F.expr("regexp_replace(array_join(_lines.letter, ''), 'H[HDO]', 'Pb')"),
    )
    reject_reason_sql = """CASE WHEN contains(_roles, 'X') THEN 'broken_line'
                    WHEN contains(_roles, 'O') THEN 'bad_header'
                    WHEN contains(_roles, 'H') THEN 'missing_body' END"""
    items_sql = f"""transform(
        filter(transform(split(_roles, ''), (role, i) -> struct(role, i)),
               at -> at.role IN ('P', 'D')),
        (at, n) -> struct(
            n + 1 AS item_no,
            _lines[at.i].action AS {ACTION},
            _lines[at.i].id AS {ID},
            if(at.role = 'P', _lines[at.i + 1].text, NULL) AS body))"""
    malformed_sql = f"array(struct(0 AS item_no, '{MALFORMED}' AS {ACTION}, NULL AS {ID}, NULL AS body))"
    other_columns = [quoted(name) for name in requests.columns if name != "payload"]
    return (
        paired.withColumn(REJECT_REASON, F.expr(reject_reason_sql))
        .withColumn(RAW, F.expr(f"nvl2({REJECT_REASON}, payload, NULL)"))
        .selectExpr(
            *other_columns,
            f"inline(if({REJECT_REASON} IS NULL, {items_sql}, {malformed_sql}))",
            REJECT_REASON,
            RAW,
        )
    )


def _classify_line(text: Column, value: Column) -> Column:
    """Return a struct of a line's text and type code, plus action and id if it may be a header."""

    def build_struct(
        type_code: str, action: str | None = None, doc_id: Column | None = None
    ) -> Column:
        fields = {"text": text, "letter": type_code, "action": action, "id": doc_id}
        return F.struct(*(F.lit(field).alias(name) for name, field in fields.items()))

    classified = F.when(~variants.is_object(value), build_struct("X"))
    has_one_key = F.size(variants.members(value)) == 1
    for action in ACTIONS:
        is_header = (
            variants.is_object(variants.get_path(value, f"$.{action}")) & has_one_key
        )
        doc_id = evaluate_once(
            variants.get_path(value, f"$.{action}.{ID}"), variants.as_text
        )
        type_code = "D" if action == "delete" else "H"
        classified = classified.when(is_header, build_struct(type_code, action, doc_id))
    return classified.otherwise(build_struct("O"))
