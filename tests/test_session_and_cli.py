from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from orderstrata import cli
from orderstrata.queries.catalog import QUERIES
from orderstrata.session import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    run_concurrently,
    resolve_work_folder,
)


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a fake cluster session that records the directories passed to setCheckpointDir."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context, folders=checkpoint_dirs)


def test_cluster_uses_configured_shared_folder():
    session = make_fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared"})
    assert resolve_work_folder(session).startswith("hdfs:///shared/")
    assert session.folders == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_cluster_session({}))


def test_run_concurrently_completes_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert (
        len(lines) == 2 * len(QUERIES) and "orders_net_changes(since, until)" in lines
    )


def test_run_passes_parameters_and_writes_result(spark, data_root, tmp_path):
    output = tmp_path / "result"
    cli.main(
        [
            "run",
            "daily_revenue",
            str(data_root / "sf0.001"),
            "day=2023-12-12",
            "--output",
            str(output),
        ]
    )
    assert pq.read_table(output)["order_date"].to_pylist() == ["2023-12-12"]


@pytest.mark.parametrize(
    "parameter, message",
    [("colour=red", "it takes: day"), ("day=soon", "no valid value")],
)
def test_run_reports_invalid_parameter(capsys, parameter, message):
    with pytest.raises(SystemExit):
        cli.main(["run", "daily_revenue", "anywhere", parameter])
    assert message in capsys.readouterr().err
