"""Every query with a plain-SQL statement of its result, compared at sf0.01."""

import pytest

from oracle import diff
from rillet.plans import number_queries as nq
from rillet.plans import pair_queries as pq
from rillet.plans import quality_queries as qq
from rillet.plans import stream_queries as sq
from rillet.plans import text_queries as tq

CASES = [
    (tq.word_count, tq.WORD_COUNT_SQL), (tq.split_words, tq.SPLIT_WORDS_SQL),
    (tq.windowed_word_count, tq.WINDOWED_WORD_COUNT_SQL), (tq.sliding_word_count, tq.SLIDING_WORD_COUNT_SQL),
    (tq.word_associations, tq.WORD_ASSOCIATIONS_SQL), (tq.udtf_flat_map_lines, tq.UDTF_FLAT_MAP_LINES_SQL),
    (nq.parse_int_lines, nq.PARSE_INT_LINES_SQL), (nq.threshold_filter_job, nq.THRESHOLD_FILTER_JOB_SQL),
    (nq.count_window_assign, nq.COUNT_WINDOW_ASSIGN_SQL), (nq.count_window_sum, nq.COUNT_WINDOW_SUM_SQL),
    (nq.count_window_reduce, nq.COUNT_WINDOW_REDUCE_SQL),
    (nq.count_window_fold_difference, nq.COUNT_WINDOW_FOLD_DIFFERENCE_SQL),
    (nq.count_window_sort, nq.COUNT_WINDOW_SORT_SQL), (nq.filtered_count_window_sum, nq.FILTERED_COUNT_WINDOW_SUM_SQL),
    (nq.tumbling_sum, nq.TUMBLING_SUM_SQL), (nq.sliding_sum, nq.SLIDING_SUM_SQL), (nq.session_sum, nq.SESSION_SUM_SQL),
    (pq.parse_pairs, pq.PARSE_PAIRS_SQL), (pq.console_render_pairs, pq.CONSOLE_RENDER_PAIRS_SQL),
    (pq.pair_running_sum, pq.PAIR_RUNNING_SUM_SQL), (pq.keyed_count_window_sum, pq.KEYED_COUNT_WINDOW_SUM_SQL),
    (pq.tumbling_sum_keyed, pq.TUMBLING_SUM_KEYED_SQL), (pq.sliding_sum_keyed, pq.SLIDING_SUM_KEYED_SQL),
    (pq.session_sum_keyed, pq.SESSION_SUM_KEYED_SQL), (pq.session_stats_keyed, pq.SESSION_STATS_KEYED_SQL),
    (pq.event_time_tumbling_keyed_sum, pq.EVENT_TIME_TUMBLING_KEYED_SUM_SQL),
    (pq.event_time_session_sum_keyed, pq.EVENT_TIME_SESSION_SUM_KEYED_SQL),
    (pq.udaf_window_reduce_max, pq.UDAF_WINDOW_REDUCE_MAX_SQL),
    (pq.udtf_window_apply_sorted, pq.UDTF_WINDOW_APPLY_SORTED_SQL), (pq.late_row_report, pq.LATE_ROW_REPORT_SQL),
    (qq.duplicate_delivery_report, qq.DUPLICATE_DELIVERY_REPORT_SQL), (qq.ingest_line_feed, qq.INGEST_LINE_FEED_SQL),
    (qq.bad_line_quarantine, qq.BAD_LINE_QUARANTINE_SQL),
    (sq.word_totals_merge, tq.WORD_COUNT_SQL), (sq.kafka_relay_job, sq.KAFKA_RELAY_JOB_SQL),
    (sq.text_file_sink, sq.TEXT_FILE_SINK_SQL), (sq.fan_out_delivery, sq.FAN_OUT_DELIVERY_SQL),
    (tq.word_count_running, sq.WORD_COUNT_JOB_SQL), (sq.word_count_job, sq.WORD_COUNT_JOB_SQL),
    (sq.pair_running_sum_stream, pq.PAIR_RUNNING_SUM_SQL), (sq.ingest_line_feed_stream, qq.INGEST_LINE_FEED_SQL),
    (qq.sender_health_report, qq.SENDER_HEALTH_REPORT_SQL), (sq.trending_words_job, sq.TRENDING_WORDS_JOB_SQL),
    (sq.count_window_apply_job, sq.COUNT_WINDOW_APPLY_JOB_SQL), (sq.count_window_sum_job, sq.COUNT_WINDOW_SUM_JOB_SQL),
    (sq.window_reduce_by_spec_job, sq.WINDOW_REDUCE_BY_SPEC_JOB_SQL), (sq.session_corrections_job, sq.SESSION_CORRECTIONS_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf001, query, sql):
    assert diff(query(spark, sf001), sql, sf001) is None


@pytest.mark.parametrize("query,sql", [(tq.word_count, tq.WORD_COUNT_SQL), (nq.count_window_sum, nq.COUNT_WINDOW_SUM_SQL),
                                       (pq.session_sum_keyed, pq.SESSION_SUM_KEYED_SQL),
                                       (pq.pair_running_sum, pq.PAIR_RUNNING_SUM_SQL),
                                       (qq.bad_line_quarantine, qq.BAD_LINE_QUARANTINE_SQL),
                                       (qq.sender_health_report, qq.SENDER_HEALTH_REPORT_SQL)],
                         ids=["word_count", "count_window_sum", "session_sum_keyed", "pair_running_sum", "quarantine",
                              "sender_health"])
def test_query_matches_sql_on_odd_rows(spark, data_root, query, sql):
    import os
    odd = os.path.join(data_root, "odd")
    assert diff(query(spark, odd), sql, odd) is None
