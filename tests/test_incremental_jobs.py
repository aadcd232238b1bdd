"""Test that incremental runs produce the same result as a single run over the full input."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.odd_archive import generate_edge_case_tables, write_archive, write_rows
from tests.support import assert_matches_sql
from tests.test_jobs_match_sql import REFERENCE_SQL_BY_JOB
from threadflow.jobs import audits, extraction, layers, live, store, threads
from threadflow.streaming import views

NUM_INPUT_PARTS = 3

# Maps each job to its incremental input table and an optional grouping key function.
# Rows with the same key must arrive together; otherwise rows arrive out of order.
INCREMENTAL_JOBS = {
    live.post_state_merge: ("post_messages", None),
    live.stream_distinct_posts: ("post_messages", None),
    live.stream_hourly_activity: ("post_messages", None),
    live.stream_new_to_hot: ("post_messages", None),
    live.stream_subject_sentiment: ("post_messages", None),
    live.stream_sliding_terms: ("forum_comments", None),
    live.stream_thread_bursts: ("forum_comments", None),
    layers.layers_fanout_stream: ("post_messages", None),
    layers.stream_dead_letter: ("post_messages", None),
    store.keyed_table_upsert: ("stored_posts", None),
    store.layers_rebuild_from_store: ("stored_posts", None),
    audits.layer_metrics_daily: ("post_messages", None),
    threads.comment_table_merge: ("forum_comments", None),
    extraction.poll_and_publish_stream: ("forum_posts", lambda row: row["polled_at"]),
}


def delete_last_commit(out_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in out_dir.rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def run_in_parts(spark, job, folder: Path):
    table, key_fn = INCREMENTAL_JOBS[job]
    tables = generate_edge_case_tables()
    data_dir = write_archive(folder / "data", tables, growing=table)
    parts = [[] for _ in range(NUM_INPUT_PARTS)]
    group_indices = {}
    for index, row in enumerate(tables[table]):
        parts[
            group_indices.setdefault(
                key_fn(row) if key_fn else index, len(group_indices)
            )
            % NUM_INPUT_PARTS
        ].append(row)
    for index, rows in enumerate(parts):
        if index == NUM_INPUT_PARTS - 1:
            delete_last_commit(folder / "out")
        write_rows(Path(data_dir, f"{table}.parquet", f"{index}.parquet"), table, rows)
        result_df = job(spark, data_dir, out_dir=str(folder / "out"))
    return result_df.toArrow()


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    selected_tests = [
        item for item in request.session.items if item.path == request.path
    ]
    jobs = [item.callspec.params["job"] for item in selected_tests]
    pool = ThreadPoolExecutor(5)
    with pytest.MonkeyPatch.context() as patch:
        # Lower the threshold so that three batches trigger compaction of the view tables.
        patch.setattr(views, "MAX_FOLDERS", 1)
        yield {
            job: pool.submit(
                run_in_parts, spark, job, tmp_path_factory.mktemp(job.__name__)
            )
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", INCREMENTAL_JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_after_late_data_restarts_and_batch_retry(
    outcomes, odd_dir, job
):
    assert_matches_sql(outcomes[job].result(), odd_dir, REFERENCE_SQL_BY_JOB[job])
