from unittest import mock

import pytest

from tallyhouse.scratch import get_scratch_dir


def make_cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    assert get_scratch_dir(make_cluster_session("hdfs:///shared/")) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_cluster_session(None))
