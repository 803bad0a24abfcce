"""The results of :mod:`strata.plans.payment_streams`, stated in DuckDB SQL."""

from strata.plans.shared_sql import WINDOWED_PAYMENTS

STREAM_APPEND_RESTART = "SELECT * FROM spend_events"

DEDUP_EVENTS_STREAM = """
SELECT * FROM spend_events QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY batch_num, arrived_at, event_time NULLS FIRST, user_id NULLS FIRST, amount NULLS FIRST)
"""

WATERMARKED_WINDOW_SUMS = f"""
SELECT window_start, window_end, user_id, sum(amount) AS total_amount
FROM {WINDOWED_PAYMENTS}
WHERE NOT late AND window_end <= (SELECT max(event_time) FROM spend_events) - INTERVAL 1 MINUTE
GROUP BY ALL
"""

WINDOW_SUMS_UPSERT_STREAM = f"""
SELECT window_start, window_end, user_id, count(*) AS event_count, sum(amount) AS total_amount,
       max(batch_num) AS last_batch
FROM {WINDOWED_PAYMENTS} WHERE NOT late GROUP BY ALL
"""

LATE_ROWS_STREAM = f"""
SELECT event_id, user_id, amount, event_time, arrived_at, batch_num, window_end, watermark
FROM {WINDOWED_PAYMENTS} WHERE late
"""

WINDOW_SUMS_BACKFILL = f"""
SELECT window_start, window_end, user_id, count(*) AS event_count, sum(amount) AS total_amount
FROM {WINDOWED_PAYMENTS} GROUP BY ALL
"""
