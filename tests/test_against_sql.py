"""Every job with reference SQL gives the SQL's rows, as a multiset, on real tables."""

from __future__ import annotations

import os

import pytest

from buzzboard.plans import board_jobs as BJ
from buzzboard.plans import feed_jobs as FJ
from buzzboard.plans import history_jobs as HJ
from buzzboard.plans import insight_jobs as IN
from buzzboard.plans import intake_jobs as IJ
from buzzboard.plans import report_jobs as RJ
from buzzboard.plans import story_jobs as TS
from buzzboard.plans import trending_jobs as TJ
from buzzboard.streaming import jobs as SJ
from tests import oracle

BATCH_CASES = {
    "decode_feed": (FJ.decode_feed, FJ.DECODED_POSTS_SQL),
    "quarantine_bad_messages": (FJ.quarantine_bad_messages, FJ.QUARANTINED_MESSAGES_SQL),
    "dedup_feed": (FJ.dedup_feed, FJ.FIRST_ARRIVALS_SQL),
    "dedup_posts_by_id": (FJ.dedup_posts_by_id, FJ.FIRST_POSTS_BY_ID_SQL),
    "feed_batch_stats": (FJ.feed_batch_stats, FJ.BATCH_MESSAGE_KINDS_SQL),
    "purge_deleted_posts": (FJ.purge_deleted_posts, FJ.FEED_WITHOUT_DELETED_POSTS_SQL),
    "lane_lag_report": (IJ.lane_lag_report, IJ.LANE_LAG_SQL),
    "sql_over_posts": (TS.sql_over_posts, TS.AUTHORS_PER_HASHTAG_SQL),
    "related_hashtags": (TS.related_hashtags, TS.HASHTAG_PAIRS_SQL),
    "trend_episodes": (TS.trend_episodes, TS.HASHTAG_EPISODES_SQL),
    "late_messages": (FJ.late_messages, FJ.LATE_ARRIVALS_SQL),
    "tokenize_posts": (FJ.tokenize_posts, FJ.POST_TOKENS_SQL),
    "key_occurrences": (FJ.key_occurrences, FJ.KEY_OCCURRENCES_SQL),
    "first_hashtags": (FJ.first_hashtags, FJ.FIRST_HASHTAGS_SQL),
    "cap_fast_lane": (IJ.cap_fast_lane, IJ.FAST_LANE_INTAKE_SQL),
    "cap_slow_lane": (IJ.cap_slow_lane, IJ.SLOW_LANE_INTAKE_SQL),
    "cap_drop_counts": (IJ.cap_drop_counts, IJ.INTAKE_DROP_COUNTS_SQL),
    "hashtag_leaderboard": (BJ.hashtag_leaderboard, BJ.HASHTAG_TOP10_PER_BATCH_SQL),
    "keyword_leaderboard": (BJ.keyword_leaderboard, BJ.KEYWORD_TOP10_PER_BATCH_SQL),
    "author_leaderboard": (BJ.author_leaderboard, BJ.AUTHOR_TOP10_PER_BATCH_SQL),
    "watchlist_leaderboard": (BJ.watchlist_leaderboard, BJ.WATCHLIST_TOP10_PER_BATCH_SQL),
    "hashtag_counts_uncut": (BJ.hashtag_counts_uncut, BJ.HASHTAG_COUNTS_PER_BATCH_SQL),
    "keyword_counts_uncut": (BJ.keyword_counts_uncut, BJ.KEYWORD_COUNTS_PER_BATCH_SQL),
    "author_counts_uncut": (BJ.author_counts_uncut, BJ.AUTHOR_COUNTS_PER_BATCH_SQL),
    "watchlist_legacy_compat": (BJ.watchlist_legacy_compat, BJ.LEGACY_WATCHLIST_ROWS_SQL),
    "hashtag_report": (RJ.hashtag_report, RJ.HASHTAGS_HOUR_TO_0030_SQL),
    "keyword_report": (RJ.keyword_report, RJ.KEYWORDS_HOUR_TO_0030_SQL),
    "author_report": (RJ.author_report, RJ.AUTHORS_DAY_TO_NOON_SQL),
    "watchlist_report": (RJ.watchlist_report, RJ.WATCHLIST_DAY_TO_NOON_SQL),
    "all_time_hashtags": (RJ.all_time_hashtags, RJ.ALL_TIME_TOP5_HASHTAGS_SQL),
    "all_time_keywords": (RJ.all_time_keywords, RJ.ALL_TIME_TOP5_KEYWORDS_SQL),
    "all_time_authors": (RJ.all_time_authors, RJ.ALL_TIME_TOP5_AUTHORS_SQL),
    "all_time_watchlist": (RJ.all_time_watchlist, RJ.ALL_TIME_TOP10_WATCHLIST_SQL),
    "hashtag_report_bounds": (RJ.hashtag_report_bounds, RJ.HASHTAG_BOUNDS_HOUR_TO_0030_SQL),
    "keyword_report_bounds": (RJ.keyword_report_bounds, RJ.KEYWORD_BOUNDS_HOUR_TO_0030_SQL),
    "four_board_snapshot": (RJ.four_board_snapshot, RJ.FOUR_BOARDS_AT_0030_SQL),
    "validate_report_requests": (RJ.validate_report_requests, RJ.VALIDATED_REQUESTS_SQL),
    "report_requests_batch": (RJ.report_requests_batch, RJ.REQUEST_ANSWERS_SQL),
    "certain_reports": (RJ.certain_reports, RJ.CERTAIN_ANSWERS_SQL),
    "delete_notice_authors": (IN.delete_notice_authors, IN.NOTICE_AUTHORS_SQL),
    "hashtags_trailing_hour": (TJ.hashtags_trailing_hour, TJ.HASHTAGS_TRAILING_HOUR_SQL),
    "keywords_trailing_hour": (TJ.keywords_trailing_hour, TJ.KEYWORDS_TRAILING_HOUR_SQL),
    "authors_trailing_day": (TJ.authors_trailing_day, TJ.AUTHORS_TRAILING_DAY_SQL),
    "watchlist_trailing_day": (TJ.watchlist_trailing_day, TJ.WATCHLIST_TRAILING_DAY_SQL),
    "exact_hashtag_report": (TJ.exact_hashtag_report, TJ.EXACT_HASHTAGS_HOUR_SQL),
    "exact_keyword_report": (TJ.exact_keyword_report, TJ.EXACT_KEYWORDS_HOUR_SQL),
    "exact_author_report": (TJ.exact_author_report, TJ.EXACT_AUTHORS_DAY_SQL),
    "truncation_loss_report": (TJ.truncation_loss_report, TJ.HASHTAG_TRUNCATION_LOSS_SQL),
    "truncation_loss_keywords": (TJ.truncation_loss_keywords, TJ.KEYWORD_TRUNCATION_LOSS_SQL),
    "hourly_hashtag_series": (TJ.hourly_hashtag_series, TJ.HOURLY_HASHTAG_TOP10_SQL),
    "hourly_keyword_series": (TJ.hourly_keyword_series, TJ.HOURLY_KEYWORD_TOP10_SQL),
    "daily_author_series": (TJ.daily_author_series, TJ.DAILY_AUTHOR_TOP10_SQL),
    "daily_watchlist_series": (TJ.daily_watchlist_series, TJ.DAILY_WATCHLIST_TOP10_SQL),
    "hashtag_risers": (TJ.hashtag_risers, TJ.HASHTAG_RISERS_SQL),
    "daily_keyword_series": (TJ.daily_keyword_series, TJ.DAILY_KEYWORD_TOP10_SQL),
    "daily_hashtag_series": (TJ.daily_hashtag_series, TJ.DAILY_HASHTAG_TOP10_SQL),
    "hashtag_first_seen": (TJ.hashtag_first_seen, TJ.HASHTAG_FIRST_SEEN_SQL),
    "author_share_of_voice": (TJ.author_share_of_voice, TJ.AUTHOR_SHARE_OF_VOICE_SQL),
    "dedup_board_history": (HJ.dedup_board_history, HJ.DISTINCT_STORED_ROWS_SQL),
    "compact_board_tables": (HJ.compact_board_tables, HJ.STORED_ROWS_WITH_DAY_SQL),
    "upsert_leaderboard_batches": (HJ.upsert_leaderboard_batches, HJ.MERGED_HASHTAG_BOARD_SQL),
    "backfill_fast_lane": (HJ.backfill_fast_lane, HJ.FAST_LANE_BOARDS_SQL),
    "backfill_slow_lane": (HJ.backfill_slow_lane, HJ.SLOW_LANE_BOARDS_SQL),
}

STREAM_CASES = {
    "decode_feed_stream": (SJ.decode_feed_stream, FJ.DECODED_POSTS_SQL),
    "fast_lane_stream": (SJ.fast_lane_stream, HJ.FAST_LANE_BOARDS_SQL),
    "slow_lane_stream": (SJ.slow_lane_stream, HJ.SLOW_LANE_BOARDS_SQL),
    "fast_lane_consumer": (SJ.fast_lane_consumer, SJ.FAST_CONSUMER_BOARDS_SQL),
    "slow_lane_consumer": (SJ.slow_lane_consumer, SJ.SLOW_CONSUMER_BOARDS_SQL),
    "cap_fast_lane_stream": (SJ.cap_fast_lane_stream, SJ.ARRIVAL_ORDER_FAST_INTAKE_SQL),
    "sliding_hour_hashtags": (SJ.sliding_hour_hashtags, SJ.SLIDING_HOUR_HASHTAG_TOP10_SQL),
    "hourly_hashtags_stream": (SJ.hourly_hashtags_stream, TJ.HOURLY_HASHTAG_TOP10_SQL),
}


def _check(spark, folder, job, sql):
    got = oracle.rows_of_spark(job(spark, folder))
    want = oracle.rows_of_duck(oracle.duck(folder), sql)
    problem = oracle.diff(got, want)
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(BATCH_CASES))
def test_batch_job_matches_sql(spark, sf001, name):
    job, sql = BATCH_CASES[name]
    _check(spark, sf001, job, sql)


@pytest.mark.parametrize("name", sorted(BATCH_CASES))
def test_batch_job_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = BATCH_CASES[name]
    _check(spark, odd, job, sql)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_final_table_matches_sql(spark, sf001, scratch, name):
    job, sql = STREAM_CASES[name]
    got = oracle.rows_of_spark(job(spark, sf001, work_dir=os.path.join(scratch, name)))
    want = oracle.rows_of_duck(oracle.duck(sf001), sql)
    problem = oracle.diff(got, want)
    assert not problem, problem
