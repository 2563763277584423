"""Where intermediate results are kept."""

from types import SimpleNamespace

import pytest

from pulsewatch.llm.common import checkpointed
from pulsewatch.sources.storage import NoWorkFolder


def test_cluster_without_a_shared_folder_is_an_error():
    # Stands in for a session on a cluster, which a test can't start.
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(NoWorkFolder):
        checkpointed(SimpleNamespace(sparkSession=SimpleNamespace(sparkContext=context, conf={})))


def test_checkpoint_keeps_rows(spark):
    assert checkpointed(spark.range(5)).count() == 5
