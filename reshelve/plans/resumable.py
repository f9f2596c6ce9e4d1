"""Run a long migration in checkpointed steps, so that a restart loses at most one step.

Each step processes a slice of the source snapshot from when the run first started. A step's
documents and its checkpoint are committed atomically, in one version of the target. No document
is therefore changed twice, even by an in-place migration with a non-idempotent transform.

Slices are hash ranges of the key. If the source was created with `partitions`, a step reads
only its own files.
"""

from reshelve.plans.migration import Migration
from reshelve.storage.collection import Collection


def run_resumable(
    run_name: str,
    migration: Migration,
    source: Collection,
    target: Collection,
    steps: int,
    stop_after: int | None = None,
) -> int:
    """Start or resume the named run, and return the number of remaining steps.

    `stop_after` limits the steps run by this call, for instance to fit a maintenance window. If a
    transform makes ids collide across steps, the later step takes precedence.
    """
    if migration.page is not None or steps < 1:
        raise ValueError("a resumable run takes the whole source, in at least one step")
    initial_state = {
        "source_version": source.version().number,
        "steps": steps,
        "finished": 0,
    }
    state = target.version().progress.get(run_name, initial_state)
    source_version = source.version(state["source_version"])
    for step in range(state["finished"], state["steps"])[:stop_after]:
        state = {**state, "finished": step + 1}
        documents = source.read_slice(step, state["steps"], source_version)
        migration.run(documents, target, progress={run_name: state})
    return state["steps"] - state["finished"]
