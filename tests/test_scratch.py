"""Test scratch storage for intermediate results."""

from types import SimpleNamespace

import pytest

from claimtide.runtime import scratch
from tests.helpers import local_path


def test_materialized_writes_to_shared_root_and_cleans_up_on_exit(spark):
    with scratch.materialized(spark.range(3)) as materialized_df:
        files = [local_path(file) for file in materialized_df.inputFiles()]
        assert materialized_df.count() == 3
        assert all(
            file.is_relative_to(local_path(scratch.get_shared_root(spark)))
            for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.get_shared_root(cluster_session) == "hdfs:///shared"
