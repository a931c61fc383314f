import pytest

from tests.support import assert_same_rows, ts_at
from tillstream.cli import main


def test_job_command_reads_csv_and_watch_prints_output(spark, tmp_path, capfd):
    (tmp_path / "views.csv").write_text(f"1,42,3,pv,{ts_at(0).timestamp():.0f}\n")
    dir_options = f"--output-dir {tmp_path}/out --checkpoint-dir {tmp_path}/checkpoint"
    options = "--text-input --mode finish --window 10m --slide 5m"
    main(f"job hot_items --source {tmp_path}/views.csv {dir_options} {options}".split())

    ranking_df = spark.read.parquet(f"{tmp_path}/out/ranking").drop("batch_id")
    assert_same_rows(ranking_df, [(ts_at(300), 1, 42, 1), (ts_at(600), 1, 42, 1)])
    main(["watch", "--folder", f"{tmp_path}/out/report"])
    assert "商品ID=42" in capfd.readouterr().out


def test_query_command_prints_or_writes_result(spark, data_root, tmp_path, capsys):
    command = ["query", "feed_quality_report", "--data-dir", f"{data_root}/sf0.001"]
    main(command)
    assert "marketing_events" in capsys.readouterr().out
    main([*command, "--output-dir", f"{tmp_path}/report"])
    assert spark.read.parquet(f"{tmp_path}/report").count() == 6


def test_invalid_duration_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        main(["job", "page_views", "--window", "soon"])
    assert "not a duration" in capsys.readouterr().err
