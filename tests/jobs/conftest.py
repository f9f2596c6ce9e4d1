from pathlib import Path

import pytest

from reshelve import Store
from reshelve.session import CHECKPOINT_DIR


@pytest.fixture
def new_folders(spark):
    """Return a function that lists the scratch folders created during the test."""
    scratch_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_folders = set(scratch_dir.iterdir())
    return lambda pattern: [
        str(folder) for folder in set(scratch_dir.glob(pattern)) - existing_folders
    ]


@pytest.fixture
def new_folder(new_folders):
    def find_folder(pattern):
        (folder,) = new_folders(pattern)
        return folder

    return find_folder


@pytest.fixture
def left_behind(spark, new_folders):
    """Return a function that finds a collection by name in the stores created during the test."""

    def find_collection(name):
        candidates = (Store(spark, root).collection(name) for root in new_folders("*"))
        (collection,) = (candidate for candidate in candidates if candidate.exists())
        return collection

    return find_collection
