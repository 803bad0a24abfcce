"""The exact results of :mod:`strata.plans.lateness`, stated in DuckDB SQL."""

from strata.plans.shared_sql import WINDOWED_PAYMENTS

WINDOW_LATE_CORRECTIONS = f"""
SELECT window_start, user_id, count(*) FILTER (late) AS late_rows,
       sum(amount) FILTER (NOT late) AS streamed_amount, sum(amount) AS corrected_amount
FROM {WINDOWED_PAYMENTS} GROUP BY ALL HAVING late_rows > 0
"""

WATERMARK_PROGRESS = f"""
WITH windowed AS {WINDOWED_PAYMENTS},
deliveries AS (
    SELECT batch_num, count(*) AS input_rows, max(arrived_at) AS last_arrival,
           max(max(event_time)) OVER (ORDER BY batch_num) - INTERVAL 1 MINUTE AS watermark_after
    FROM spend_events GROUP BY batch_num)
SELECT batch_num, input_rows,
       (SELECT count(*) FROM windowed WHERE late AND batch_num = deliveries.batch_num) AS late_rows,
       watermark_after, (epoch_us(last_arrival) - epoch_us(watermark_after)) / 1e6 AS lag_seconds,
       (SELECT count(DISTINCT (window_end, user_id)) FROM windowed
        WHERE batch_num <= deliveries.batch_num AND window_end > watermark_after) AS open_groups
FROM deliveries
"""

WATERMARK_DELAY_TRADEOFF = f"""
SELECT delay_seconds, count(event_id) AS dropped_rows, coalesce(sum(amount), 0) AS dropped_amount,
       count(DISTINCT (window_end, user_id)) FILTER (event_id IS NOT NULL) AS affected_groups,
       dropped_rows / nullif((SELECT count(event_time) FROM spend_events), 0) AS dropped_share
FROM (VALUES (0), (30), (60), (120), (300), (900)) AS delays (delay_seconds)
LEFT JOIN {WINDOWED_PAYMENTS} ON window_end <= seen - to_seconds(delay_seconds)
GROUP BY delay_seconds
"""

EVENT_VS_ARRIVAL_WINDOWS = f"""
WITH events AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, arrived_at) AS arrival FROM {WINDOWED_PAYMENTS}),
by_event AS (
    SELECT window_start, count(*) AS n, sum(amount) AS total,
           count(*) FILTER (arrival = window_start) AS same
    FROM events GROUP BY window_start),
by_arrival AS (
    SELECT arrival AS window_start, count(*) AS n, sum(amount) AS total
    FROM events GROUP BY arrival)
SELECT window_start, coalesce(by_event.n, 0) AS event_rows,
       coalesce(by_event.total, 0) AS event_amount, coalesce(by_arrival.n, 0) AS arrival_rows,
       coalesce(by_arrival.total, 0) AS arrival_amount, coalesce(same, 0) AS same_window_rows
FROM by_event FULL JOIN by_arrival USING (window_start)
"""
