"""Send changes to an external target in batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.columns import ID, body_schema, quoted
from reshelve.operators.python_rows import slice_batches, to_python
from reshelve.operators.results import reject
from reshelve.operators.verbs import check_action


class Change(NamedTuple):
    action: str
    id: str
    body: dict


Sender = Callable[[Sequence[Change]], Sequence[int]]


def send_in_batches(
    documents: DataFrame, sender: Sender, batch_size: int, action: str = "index"
) -> DataFrame:
    """Call `sender` on batches of changes. It must return one HTTP status per change.

    Returns `_id`, `http_status`, `batch_id` and `batch_items` for each document. Each partition
    is one writer, and only its last batch may be partial. Batches are sent every time the result
    is evaluated, so materialize it once. A retried task resends its batches.
    """
    check_action(action)
    if not callable(sender) or batch_size < 1:
        raise ValueError("a callable sender and a positive batch size are needed")

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        changes = (
            Change(action, doc_id, body)
            for record_batch in slice_batches(record_batches)
            for doc_id, body in zip(*map(to_python, record_batch.columns))
        )
        for batch_no, batch in enumerate(batched(changes, batch_size)):
            statuses = list(sender(batch))
            if len(statuses) != len(batch):
                raise ValueError(
                    f"the sender gave {len(statuses)} answers to {len(batch)} changes"
                )
            yield pa.record_batch(
                {
                    ID: pa.array([change.id for change in batch], pa.string()),
                    "http_status": pa.array(statuses, pa.int32()),
                    "batch_id": pa.repeat(f"{partition_id}-{batch_no}", len(batch)),
                    "batch_items": pa.repeat(
                        pa.scalar(len(batch), pa.int32()), len(batch)
                    ),
                }
            )

    bodies = documents.select(
        ID, F.struct(*map(quoted, body_schema(documents).names)).alias("body")
    )
    return bodies.mapInArrow(
        send_partition,
        f"{ID} string, http_status int, batch_id string, batch_items int",
    )


def reject_failed_responses(responses: DataFrame) -> DataFrame:
    """Mark responses without a 2xx status for quarantine."""
    return reject(
        responses, F.expr("if(http_status BETWEEN 200 AND 299, NULL, 'refused')")
    )
