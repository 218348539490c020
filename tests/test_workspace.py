from types import SimpleNamespace

import pytest

from tests.compare import assert_rows_equal
from tillstream.sources.workspace import materialize, release, create_scratch_folder


def test_materialize_writes_to_configured_checkpoint_dir(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    materialized_df = materialize(spark.range(3))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


def test_release_accepts_only_materialized_dataframes(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    released_df = materialize(spark.range(2))
    retained_df = materialize(spark.range(3))
    release(released_df)
    with pytest.raises(KeyError):
        release(spark.read.parquet(*retained_df.inputFiles()))
    assert len(list(tmp_path.iterdir())) == 1
    assert retained_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
