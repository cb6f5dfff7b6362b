"""The command-line entry point finds and runs jobs."""

from __future__ import annotations

from curbside.__main__ import jobs, main


def test_list_and_run(spark, small_dir, capsys, tmp_path):
    main(["--list"])
    assert "precinct_revenue" in capsys.readouterr().out.split()
    target = str(tmp_path / "agencies")
    main(["top_agencies", small_dir, "--write", target])
    assert spark.read.parquet(target).count() == 5
