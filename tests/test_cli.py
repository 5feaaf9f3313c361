import pytest

from ratewise import cli
from ratewise.plans import profile_sql
from ratewise.sources.output import Output
from tests.support import assert_matches_sql


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {
        "analyse_archive_folder",
        "ingest_text_folders",
        "stream_daily_rmse",
    } <= set(cli.discover_jobs())
    assert all(name in help_text for name in cli.discover_jobs())


def test_job_prints_and_writes_result(spark, catalogs, tmp_path, capsys):
    data_dir = catalogs["ordinary"].folder
    cli.main(["distinct_counts", data_dir, "--output", str(tmp_path)])
    assert "n_users" in capsys.readouterr().out
    result_df = Output(spark, str(tmp_path)).read("results/distinct_counts")
    assert_matches_sql(result_df, profile_sql.CARDINALITIES, data_dir)
