from unittest.mock import Mock

import pytest

from reshelve.errors import ReshelveError
from reshelve.session import CHECKPOINT_DIR, materialize, scratch_folder


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR) in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(ReshelveError, match=CHECKPOINT_DIR):
        scratch_folder(session, "anything")
