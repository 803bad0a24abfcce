"""The results of :mod:`strata.plans.change_reports`, stated in DuckDB SQL."""

from strata.plans.shared_sql import CHANGES, counted

CUSTOMER_CITY_ON_DATE = f"""
SELECT as_of, customer_id, name, city, sequence_num
FROM {counted()} JOIN (VALUES (DATE '2024-03-31'), (DATE '2024-06-30')) AS dates (as_of)
  ON event_time::DATE <= as_of
QUALIFY NOT deleted AND sequence_num = max(sequence_num) OVER (PARTITION BY as_of, customer_id)
"""

CITY_CHANGES_PER_QUARTER = f"""
WITH moves AS (
    SELECT * FROM {counted()} WINDOW in_order AS (PARTITION BY customer_id ORDER BY sequence_num)
    QUALIFY NOT deleted AND NOT lag(deleted) OVER in_order AND city <> lag(city) OVER in_order)
SELECT date_trunc('quarter', event_time)::DATE AS quarter_start, count(*) AS moves,
       count(DISTINCT customer_id) AS customers
FROM moves GROUP BY ALL
"""

CDC_TOMBSTONES = f"""
WITH final_deletes AS (
    SELECT * FROM {CHANGES}
    QUALIFY deleted AND sequence_num = max(sequence_num) OVER (PARTITION BY customer_id)),
tombstones AS (
    SELECT customer_id, sequence_num AS deleted_sequence, min(batch_num) AS deleted_batch
    FROM final_deletes GROUP BY ALL)
SELECT customer_id, deleted_sequence, deleted_batch,
       count(*) FILTER (NOT deleted AND batch_num > deleted_batch) AS blocked_events,
       bool_or(NOT deleted) AS ever_written
FROM tombstones JOIN {CHANGES} USING (customer_id) GROUP BY ALL
"""

CDC_ARRIVAL_REPORT = """
WITH first_arrivals AS (
    SELECT customer_id, sequence_num, min(batch_num) AS batch_num FROM cdc_events GROUP BY ALL),
highest_before AS (
    SELECT customer_id, batch_num, max(max(sequence_num)) OVER (
        PARTITION BY customer_id ORDER BY batch_num
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest
    FROM cdc_events GROUP BY customer_id, batch_num),
changes AS (
    SELECT batch_num, count(*) AS total, count(*) FILTER (sequence_num < highest) AS overtaken
    FROM first_arrivals JOIN highest_before USING (customer_id, batch_num) GROUP BY batch_num),
deliveries AS (
    SELECT batch_num, count(*) AS event_rows, count(DISTINCT customer_id) AS customers
    FROM cdc_events GROUP BY batch_num)
SELECT deliveries.*, coalesce(total - overtaken, 0) AS in_order,
       coalesce(overtaken, 0) AS out_of_order, event_rows - coalesce(total, 0) AS repeats
FROM deliveries LEFT JOIN changes USING (batch_num)
"""

CDC_OPERATION_AUDIT = f"""
WITH states AS (
    SELECT customer_id, sequence_num,
           lag(CASE WHEN bool_or(deleted) THEN 'deleted' ELSE 'live' END, 1, 'absent') OVER (
               PARTITION BY customer_id ORDER BY sequence_num) AS prior_state
    FROM {CHANGES} GROUP BY customer_id, sequence_num)
SELECT operation, prior_state, count(*) AS event_count, count(DISTINCT customer_id) AS customers,
       coalesce(operation = 'INSERT' AND prior_state <> 'live'
                OR operation IN ('UPDATE', 'DELETE') AND prior_state = 'live', false) AS expected
FROM (SELECT DISTINCT customer_id, sequence_num, operation FROM cdc_events)
JOIN states USING (customer_id, sequence_num) GROUP BY operation, prior_state
"""
