import pytest

from clinicatlas.__main__ import main
from clinicatlas.sources.stored import SnapshotTable


def test_runs_job_with_options_and_writes_result(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("clinicatlas.__main__.build_session", lambda: spark)
    main(["radius_search", tiny_dir, "--set", "miles=5", "--result", str(tmp_path)])
    assert (
        0
        < SnapshotTable(spark, str(tmp_path)).read().selectExpr("max(miles)").first()[0]
        <= 5
    )


def test_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["pending_work", "anywhere", "--output-dir", "out"])
    assert "pending_work has no option output_dir" in capsys.readouterr().err
