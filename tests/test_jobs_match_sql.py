"""Compare jobs with exact results to their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from threadflow.jobs import (
    audits,
    audits_sql,
    authors,
    authors_sql,
    extraction,
    extraction_sql,
    history,
    history_sql,
    layers,
    layers_sql,
    live,
    live_sql,
    sentiment,
    sentiment_sql,
    store,
    store_sql,
    terms,
    terms_sql,
    threads,
    threads_sql,
)

REFERENCE_SQL_BY_JOB = {
    extraction.extract_listings: extraction_sql.LISTED_COMMENTS,
    extraction.extract_and_publish: extraction_sql.PUBLISHED_LISTINGS,
    extraction.poll_and_publish_stream: extraction_sql.PUBLISHED_POLLS,
    extraction.validate_and_publish: extraction_sql.PUBLISHED_RECORDS,
    extraction.quarantine_rejects: extraction_sql.REJECTED_FIELDS,
    extraction.community_dump_read: extraction_sql.SINGLE_COMMUNITY_POSTS,
    layers.bronze_ingest: layers_sql.BRONZE_ROWS,
    layers.silver_clean: layers_sql.SILVER_ROWS,
    layers.gold_tokenize: layers_sql.GOLD_ROWS,
    layers.gold_comment_tokens: layers_sql.GOLD_COMMENT_TOKENS,
    layers.gold_tokenize_unicode: layers_sql.UNICODE_TOKENS,
    layers.silver_legacy_parity: layers_sql.LEGACY_SILVER_DIFFERENCES,
    layers.layers_fanout_stream: layers_sql.JOINED_LAYERS,
    layers.layers_supervised_run: layers_sql.ROWS_PER_LAYER,
    layers.layers_resume_after_stop: layers_sql.LAYERS_AFTER_RESTARTS,
    layers.layers_replay_from_start: layers_sql.LAYERS_AFTER_REPLAY,
    layers.stream_dead_letter: layers_sql.MESSAGE_ROUTES,
    store.keyed_table_upsert: store_sql.LATEST_WRITES,
    store.layers_rebuild_from_store: store_sql.REBUILT_LAYERS,
    store.store_duplicate_cleanup: store_sql.DEDUPLICATION_RESULTS,
    store.removed_post_purge: store_sql.PURGED_LAYERS,
    store.bronze_schema_evolution: store_sql.EVOLVED_BRONZE,
    threads.thread_order: threads_sql.THREAD_POSITIONS,
    threads.comment_subtree_totals: threads_sql.SUBTREE_TOTALS,
    threads.nest_all_threads: threads_sql.NESTED_THREADS,
    threads.nest_thread_pages: threads_sql.THREAD_PAGES,
    threads.clean_comments: threads_sql.CLEAN_COMMENTS,
    threads.comment_table_merge: threads_sql.CURRENT_COMMENTS,
    history.post_edit_history: history_sql.BODY_VERSIONS,
    history.post_score_trajectory: history_sql.SCORE_HISTORY,
    history.hot_listing_spells: history_sql.HOT_SESSIONS,
    history.comments_from_log: history_sql.RECOVERED_COMMENTS,
    audits.comment_filter_audit: audits_sql.FILTER_AUDIT,
    audits.missed_notice_openings: audits_sql.MISSED_NOTICES,
    audits.listing_coverage: audits_sql.LISTING_COVERAGE,
    audits.dump_integrity_audit: audits_sql.INTEGRITY_VIOLATIONS,
    audits.schema_drift_report: audits_sql.SCHEMA_DRIFT,
    audits.offset_gap_audit: audits_sql.OFFSET_GAPS,
    audits.layers_reconcile: audits_sql.LAYER_DISCREPANCIES,
    audits.layer_backlog_hourly: audits_sql.HOURLY_BACKLOG,
    audits.layer_metrics_daily: audits_sql.DAILY_METRICS,
    terms.top_terms_by_category: terms_sql.TOP_TERMS,
    terms.stop_word_impact: terms_sql.STOP_WORD_IMPACT,
    terms.tokenizer_loss: terms_sql.TOKENIZER_LOSS,
    terms.vocabulary_build: terms_sql.VOCABULARY,
    terms.post_keywords: terms_sql.KEYWORDS,
    terms.community_distinctive_terms: terms_sql.DISTINCTIVE_TERMS,
    terms.collocations: terms_sql.COLLOCATIONS,
    terms.trending_terms: terms_sql.TRENDING_TERMS,
    sentiment.comment_sentiment: sentiment_sql.COMMENT_SENTIMENT,
    sentiment.post_reception: sentiment_sql.POST_AND_COMMENT_SENTIMENT,
    sentiment.thread_polarization: sentiment_sql.THREAD_POLARIZATION,
    sentiment.reply_sentiment_transitions: sentiment_sql.SENTIMENT_TRANSITIONS,
    sentiment.lexicon_accuracy: sentiment_sql.LEXICON_CONFUSION_MATRIX,
    sentiment.lexicon_extension: sentiment_sql.LEXICON_CANDIDATES,
    sentiment.subject_sentiment_daily: sentiment_sql.DAILY_SUBJECT_SENTIMENT,
    sentiment.sentiment_shift_alerts: sentiment_sql.SENTIMENT_SHIFTS,
    sentiment.subject_share_of_voice: sentiment_sql.SHARE_OF_VOICE,
    sentiment.subject_term_associations: sentiment_sql.ASSOCIATED_TERMS,
    sentiment.subject_post_search: sentiment_sql.RELEVANT_POSTS,
    authors.community_activity_rollup: authors_sql.ACTIVITY_ROLLUP,
    authors.missed_bot_accounts: authors_sql.REPETITIVE_ACCOUNTS,
    authors.link_hosts: authors_sql.CITED_HOSTS,
    authors.author_influence: authors_sql.AUTHOR_PAGERANK,
    authors.conversation_circles: authors_sql.MUTUAL_REPLY_COMPONENTS,
    live.post_state_merge: live_sql.POST_STATES,
    live.stream_distinct_posts: live_sql.DISTINCT_TEXTS,
    live.stream_hourly_activity: live_sql.HOURLY_ACTIVITY,
    live.stream_new_to_hot: live_sql.TIME_TO_HOT,
    live.stream_subject_sentiment: live_sql.HOURLY_SUBJECT_SENTIMENT,
    live.stream_sliding_terms: live_sql.SLIDING_TERMS,
    live.stream_thread_bursts: live_sql.THREAD_BURSTS,
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since a single job on small tables leaves cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["tables"]): pool.submit(
            lambda job, data_dir: job(spark, data_dir).toArrow(),
            case["job"],
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, outcomes, job, tables):
    actual = outcomes[job, tables].result()
    assert_matches_sql(
        actual, request.getfixturevalue(tables), REFERENCE_SQL_BY_JOB[job]
    )
    assert len(actual) > 0 or tables == "empty_dir"
