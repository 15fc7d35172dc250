"""The command line runs the daily job and reports rows per table."""

import json

from docmart.__main__ import main


def test_daily_command_loads_and_reports(spark, sf001, tmp_path, capsys):
    code = main(["daily", "--sources", sf001, "--warehouse", str(tmp_path / "wh"),
                 "--loaded-at", "2024-05-02T00:00:00+00:00"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 0
    assert set(report["outcome"].values()) == {"loaded", "built"}
    assert report["rows"]["user_sessions"] > 0 and len(report["rows"]) == 7
    assert main(["recover", "--warehouse", str(tmp_path / "wh")]) == 0


def test_one_task_alone(spark, sf001, tmp_path, capsys):
    folders = ["--sources", sf001, "--warehouse", str(tmp_path / "wh")]
    assert main(["run", "load_products", *folders]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["outcome"] == {"load_products": "loaded"}
    assert {name for name, n in report["rows"].items() if n} == {"products"}
