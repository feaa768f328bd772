from types import SimpleNamespace

import pytest

from planledger import runtime


def make_stub_session(master: str) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_temp_path_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn")
    session.conf[runtime.CHECKPOINT_DIR_SETTING] = "hdfs:///shared/"
    assert runtime.new_temp_path(session, "trial").startswith("hdfs:///shared/trial_")


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    local_session = make_stub_session("local[2]")
    assert runtime.get_checkpoint_dir(local_session) == runtime.get_checkpoint_dir(
        local_session
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_stub_session("yarn"))


def test_session_settings_are_restored_on_error(spark):
    with pytest.raises(KeyError), runtime.session_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "made.up": "x"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("made.up", None),
    ) == ("4", None)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, spark.range(3).count, spark.range(5).count
    ) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
