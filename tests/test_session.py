"""Tests for checkpoint and work table locations."""

from unittest.mock import Mock

import pytest

from ferryline.errors import FerrylineError
from ferryline.frames import checkpoint
from ferryline.session import (
    CHECKPOINT_DIR,
    make_work_path,
    get_shared_folder,
    map_concurrently,
)
from ferryline.sources import files


def make_unconfigured_session(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    return session


def test_work_paths_and_checkpoints_use_configured_directory(spark):
    checkpoint_dir = files.qualify_path(spark, spark.conf.get(CHECKPOINT_DIR))
    assert make_work_path(spark, "job").startswith(f"{checkpoint_dir}/")
    existing_checkpoints = set(files.glob(spark, f"{checkpoint_dir}/*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    # Count only new checkpoints, since Spark may concurrently clean up those from other tests.
    assert (
        len(set(files.glob(spark, f"{checkpoint_dir}/*/rdd-*")) - existing_checkpoints)
        == 1
    )
    assert checkpointed_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_directory(master):
    with pytest.raises(FerrylineError, match=CHECKPOINT_DIR):
        get_shared_folder(make_unconfigured_session(master))


def test_local_session_falls_back_to_temporary_directory():
    session = make_unconfigured_session("local[4]")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_concurrent_jobs_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "caller")
    assert map_concurrently(spark, sc.getLocalProperty, ["owner", "other"]) == [
        "caller",
        None,
    ]
