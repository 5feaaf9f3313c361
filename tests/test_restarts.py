"""Jobs that are restarted or run incrementally produce the same tables as a single uninterrupted run."""

import os
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest

from ratewise.plans import analysis, analysis_sql, maintenance, maintenance_sql
from ratewise.sources import catalog, filesystem
from ratewise.sources.output import Output
from ratewise.sources.tables import COMMIT_MARKER
from ratewise.streaming import landing, models, monitoring, results_sql
from tests.datasets import (
    BASE_TIME,
    make_edge_case_tables,
    write_catalog,
    write_table,
    make_zip,
)
from tests.support import assert_matches_sql, assert_rows_equal

TABLES = make_edge_case_tables()
OLD_MTIME = 1_000_000_000


@contextmanager
def stopped(at: str, after_commit: bool = False):
    """Inject and expect a failure just before, or just after, the job commits a folder whose path contains ``at``."""
    original_touch = filesystem.touch

    def failing_touch(spark, path):
        if at not in path or after_commit:
            original_touch(spark, path)
        if at in path:
            raise InterruptedError("made-up outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(filesystem, "touch", failing_touch)
        yield


def list_commit_markers(folder) -> set[Path]:
    return set(Path(folder).rglob(COMMIT_MARKER))


def run_in_two_deliveries(spark, job, table_name, folder, failure_context=None):
    """Run the job on half the rows, then add the rest in a backdated file and rerun, optionally failing once first."""
    rows = TABLES[table_name]
    output_dir = str(folder / "out")
    data_dir = write_catalog(folder / "in", **TABLES | {table_name: rows[::2]})
    job(spark, data_dir, output_dir)
    late_file = Path(data_dir, f"{table_name}.parquet", "later.parquet")
    write_table(late_file, table_name, rows[1::2])
    os.utime(late_file, (OLD_MTIME, OLD_MTIME))
    if failure_context:
        with failure_context:
            job(spark, data_dir, output_dir)
    return job(spark, data_dir, output_dir)


STREAMING_JOB_CASES = {
    landing.stream_ingest_lines: (results_sql.TOTALS_PER_FILE, "rating_lines", False),
    landing.stream_enrich_feed: (results_sql.ENRICHED_EVENTS, "rating_feed", True),
    monitoring.stream_daily_rmse: (results_sql.DAILY_ERRORS, "rating_feed", True),
    monitoring.stream_weekly_genre_stats: (
        results_sql.WEEKLY_GENRE_MEANS,
        "rating_feed",
        False,
    ),
    models.stream_item_effects: (results_sql.CURRENT_ITEM_EFFECTS, "rating_feed", True),
    models.stream_user_fold_in: (
        results_sql.FOLDED_IN_USER_EFFECTS,
        "rating_feed",
        True,
    ),
}


@pytest.mark.parametrize("job", STREAMING_JOB_CASES, ids=lambda job: job.__name__)
def test_stream_processes_each_batch_exactly_once(spark, job, tmp_path):
    expected_sql, table_name, after_commit = STREAMING_JOB_CASES[job]
    result = run_in_two_deliveries(
        spark, job, table_name, tmp_path, stopped("/v000001_", after_commit)
    )
    assert_matches_sql(result, expected_sql, str(tmp_path / "in"))


def test_each_line_is_written_to_exactly_one_table(spark, tmp_path):
    run_in_two_deliveries(
        spark,
        landing.stream_ingest_lines,
        "rating_lines",
        tmp_path,
        stopped("lines/v000001_"),
    )
    committed_dirs = [
        str(marker.parent)
        for name in ("line_ratings", "quarantine")
        for marker in list_commit_markers(tmp_path / "out" / name)
    ]
    assert_rows_equal(
        spark.read.schema("line_id bigint").parquet(*committed_dirs),
        [row[:1] for row in TABLES["rating_lines"]],
    )


def test_factors_are_independent_of_batching_late_data_and_restarts(
    spark, tmp_path, monkeypatch
):
    job = models.stream_factor_updates
    events = [event for event in TABLES["rating_feed"] if 0 < event[0] <= 120]
    expected_df = job(
        spark, write_catalog(tmp_path / "whole", **TABLES | {"rating_feed": events})
    )

    monkeypatch.setitem(catalog.STREAM_OPTIONS, "maxBytesPerTrigger", 1)
    on_time_events = [event for event in events if not 40 < event[0] < 50]
    data_dir = write_catalog(
        tmp_path / "in", **TABLES | {"rating_feed": on_time_events}
    )
    output_dir = str(tmp_path / "out")
    with stopped("factor_events/v000001_", after_commit=True):
        job(spark, data_dir, output_dir)
    job(spark, data_dir, output_dir)
    write_table(
        Path(data_dir, "rating_feed.parquet", "later.parquet"), "rating_feed", events
    )
    with stopped("changes/v000002_"):
        job(spark, data_dir, output_dir)
    replayed_df = job(spark, data_dir, output_dir)
    assert_rows_equal(replayed_df, expected_df.collect())
    new_users = {row[1] for row in TABLES["rating_feed"]} - {
        row[0] for row in TABLES["ratings"]
    }
    assert new_users & {
        row.key_id for row in replayed_df.filter("kind = 'user' AND f1 != 0").collect()
    }


def test_interrupted_upsert_resumes_at_first_uncommitted_month(
    spark, catalogs, tmp_path
):
    data_dir = catalogs["hostile"].folder
    with stopped("/changes/", after_commit=True):
        maintenance.upsert_ratings(spark, data_dir, str(tmp_path))
    assert len(list_commit_markers(tmp_path)) == 2
    for _ in range(2):
        assert_matches_sql(
            maintenance.upsert_ratings(spark, data_dir, str(tmp_path)),
            maintenance_sql.CURRENT_RATINGS,
            data_dir,
        )
        assert len(list_commit_markers(tmp_path)) == 5


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, catalogs, tmp_path
):
    session = spark.newSession()
    landing.stream_enrich_feed(session, catalogs["hostile"].folder, str(tmp_path))
    assert list(tmp_path.rglob("*.changelog"))
    assert "RocksDB" not in session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.parametrize(
    "job, statement, stop_at",
    [
        (maintenance.upsert_ratings, maintenance_sql.CURRENT_RATINGS, "/changes/"),
        (
            maintenance.refresh_model_monthly,
            maintenance_sql.MONTHLY_MODELS,
            "appended_ratings",
        ),
    ],
    ids=["ratings", "models"],
)
def test_late_arriving_file_for_earlier_month_is_applied(
    spark, job, statement, stop_at, tmp_path
):
    late_events = [event for event in TABLES["rating_feed"] if 20 < event[0] < 70]
    on_time_events = [
        event for event in TABLES["rating_feed"] if event not in late_events
    ]
    delete_event = (900, 3, 5, None, 1_700_000_000, BASE_TIME + timedelta(days=2))
    event_at_max_time = (
        901,
        500,
        5,
        1.0,
        1_700_000_000,
        max(event[-1] for event in on_time_events),
    )
    data_dir = write_catalog(
        tmp_path / "in", **TABLES | {"rating_feed": on_time_events}
    )
    output_dir = str(tmp_path / "out")
    job(spark, data_dir, output_dir)
    late_batch = [*late_events, delete_event, event_at_max_time]
    write_table(
        Path(data_dir, "rating_feed.parquet", "later.parquet"),
        "rating_feed",
        late_batch,
    )
    with stopped(stop_at, after_commit=True):
        job(spark, data_dir, output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), statement, data_dir)


def test_movie_status_is_relative_to_original_table_across_batches(spark, tmp_path):
    first_edits = [(1, 1, "Changed", None, BASE_TIME), (2, 2, "New", None, BASE_TIME)]
    second_edits = [
        (3, 1, "Original", None, BASE_TIME),
        (4, 2, None, "Farce", BASE_TIME),
    ]
    data_dir = write_catalog(
        tmp_path / "in", movies=[(1, "Original", "Drama")], movie_edits=first_edits
    )
    maintenance.upsert_movies(spark, data_dir, str(tmp_path / "out"))
    write_table(
        Path(data_dir, "movie_edits.parquet", "later.parquet"),
        "movie_edits",
        second_edits,
    )
    expected = [(1, "Original", "Drama", "unchanged"), (2, "New", "Farce", "inserted")]
    assert_rows_equal(
        maintenance.upsert_movies(spark, data_dir, str(tmp_path / "out")), expected
    )


def test_upsert_movies_is_idempotent(spark, catalogs, tmp_path):
    data_dir = catalogs["hostile"].folder
    for _ in range(2):
        movies_df = maintenance.upsert_movies(spark, data_dir, str(tmp_path))
        assert_matches_sql(movies_df, maintenance_sql.EDITED_MOVIES, data_dir)


def test_monthly_refresh_adds_new_events_without_double_counting(spark, tmp_path):
    early_events, late_events = (
        [event for event in TABLES["rating_feed"] if (event[0] < 200) == is_early]
        for is_early in (True, False)
    )
    data_dir = write_catalog(tmp_path / "in", **TABLES | {"rating_feed": early_events})
    output_dir = str(tmp_path / "out")
    maintenance.refresh_model_monthly(spark, data_dir, output_dir)
    write_table(
        Path(data_dir, "rating_feed.parquet", "later.parquet"),
        "rating_feed",
        late_events + early_events[:50],
    )
    with stopped("appended_ratings", after_commit=True):
        maintenance.refresh_model_monthly(spark, data_dir, output_dir)
    assert_matches_sql(
        maintenance.refresh_model_monthly(spark, data_dir, output_dir),
        maintenance_sql.MONTHLY_MODELS,
        data_dir,
    )
    assert len(list_commit_markers(Path(output_dir, "monthly_models"))) == 5


def test_full_analysis_resumes_without_rerunning_completed_stages(spark, tmp_path):
    movies = [
        (item_id, f"Title {item_id}", genres or "")
        for item_id, _, genres in TABLES["movies"]
    ]
    reference_dir = write_catalog(
        tmp_path / "tables", ratings=TABLES["ratings"], movies=movies
    )
    archive_dir = tmp_path / "in"
    output = Output(spark, str(tmp_path / "out"))
    archive_dir.mkdir()
    for part in range(3):
        rows_by_file = {
            "ratings.dat": TABLES["ratings"][part::3],
            "movies.dat": movies[part::3],
        }
        file_contents = {
            name: "\n".join("::".join(map(str, row)) for row in rows)
            for name, rows in rows_by_file.items()
        }
        (archive_dir / f"{part}.zip").write_bytes(make_zip(file_contents))

    with stopped("leaderboard"):
        analysis.analyse_archive_folder(spark, str(archive_dir), output.folder)
    markers_before_restart = list_commit_markers(output.folder)
    result = analysis.analyse_archive_folder(spark, str(archive_dir), output.folder)

    assert_matches_sql(
        result,
        f"SELECT *, rmse <= 0.8649 AS meets_target FROM ({analysis_sql.LEADERBOARD})",
        reference_dir,
    )
    assert [
        marker.parts[-3]
        for marker in list_commit_markers(output.folder) - markers_before_restart
    ] == ["leaderboard"]
    assert_matches_sql(
        output.read("penalty_curves"), analysis_sql.PENALTY_CURVES, reference_dir
    )
    committed_tables = {marker.parts[-3] for marker in markers_before_restart}
    assert {
        "facts",
        "dev",
        "validation",
        "train",
        "test",
        "preview",
        "best_items",
        "final_model",
    } <= committed_tables

    for changed_archive in ("0.zip", "new.zip"):
        (archive_dir / changed_archive).write_bytes(
            make_zip({"ratings.dat": "1::1::1::1"})
        )
        with pytest.raises(ValueError, match="other archives"):
            analysis.analyse_archive_folder(spark, str(archive_dir), output.folder)
