from pathlib import Path
from unittest.mock import Mock

import pytest

from shelfwork.session import run_concurrently, get_shared_folder


def session(master: str, conf: dict[str, str]) -> Mock:
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_folder(session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_shared_folder(session("yarn", {}))


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
