import pytest
from relata.__main__ import _value, jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("social_load", "top_sender_per_recipient", "audit_stream", "calendar_presence"):
        assert out.count(f"\n{name}(") + out.startswith(f"{name}(") == 1
    assert all(callable(f) for f in jobs().values())


def test_parameter_values():
    assert _value("2") == 2 and _value("0.5") == 0.5 and _value("may,august") == ["may", "august"]
    assert _value("5,1,2") == [5, 1, 2] and _value("2025-01-01") == "2025-01-01"


def test_run_writes_a_job_result(small_dir, tmp_path):
    import subprocess
    import sys

    import pyarrow.parquet as pq

    out = tmp_path / "ids"
    cmd = [sys.executable, "-m", "relata", "run", "users_by_id_list", "--data", small_dir, "--param", "ids=5,1,2",
           "--out", str(out), "--master", "local[1]"]
    subprocess.run(cmd, check=True, timeout=300, capture_output=True)
    table = pq.read_table(out)
    assert sorted(table.column("position").to_pylist()) == [1, 2, 3]


def test_settings_and_lasting_tables(spark, small_dir, tmp_path, monkeypatch):
    from relata import __main__ as cli
    from relata.sources.store import TableStore

    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    assert (cli._value("false"), cli._value("True"), cli._value("2")) == (False, True, 2)
    arguments = ["--data", small_dir, "--store", str(tmp_path / "tables")]
    assert cli.main(["run", "purge_future_rows", *arguments]) == 0
    kept = TableStore.open(spark, str(tmp_path / "tables")).read("messages")
    assert 0 < kept.count() < spark.read.parquet(f"{small_dir}/messages.parquet").count()
    with pytest.raises(SystemExit):
        cli.main(["run", "newest_messages", *arguments])
