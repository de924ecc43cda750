"""Where intermediate data may go."""

import os
from types import SimpleNamespace

import pytest

from tavola.session import WrittenSteps, ensure_checkpoint_dir


def test_cluster_without_shared_folder_is_refused():
    spark = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default),
                            sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(spark)


def test_local_session_gets_a_folder(spark):
    folder = ensure_checkpoint_dir(spark)
    assert folder == ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_each_written_step_replaces_the_one_before(spark):
    steps = WrittenSteps(spark, "steps")
    rows = steps.write(spark.range(10))
    for _ in range(3):
        rows = steps.write(rows.selectExpr("id + 1 AS id"))
    assert sorted(row.id for row in rows.collect()) == list(range(3, 13))
    assert len({os.path.dirname(file) for file in rows.inputFiles()}) == 1
    assert os.listdir(steps._folder) == ["3"]
