"""The results of :mod:`strata.plans.time_travel`, stated in DuckDB SQL."""

from strata.plans.merges_sql import upserted_values_sql
from strata.plans.shared_sql import (
    COMPLETED_ORDERS,
    SILVER_ORDERS,
    UPDATE_LOG,
    customer_versions_sql,
    live_customers_sql,
)

APPEND_TIME_TRAVEL_COUNTS = """
WITH versions AS (
    SELECT row_number() OVER so_far - 1 AS version,
           max(max(arrived_at)) OVER so_far AS committed_at,
           (sum(count(*)) OVER so_far)::BIGINT AS row_count
    FROM spend_events GROUP BY batch_num WINDOW so_far AS (ORDER BY batch_num)),
reads AS (
    SELECT 'version_0' AS read_as, 0 AS wanted
    UNION ALL SELECT 'current', max(version) FROM versions
    UNION ALL SELECT 'one_minute_ago', max(version) FROM versions
    WHERE committed_at <= (SELECT max(arrived_at) FROM spend_events) - INTERVAL 1 MINUTE)
SELECT read_as, versions.* FROM reads LEFT JOIN versions ON version = wanted
"""

STATE_AS_OF_VERSION = f"""
SELECT 0::BIGINT AS version, * FROM {live_customers_sql("batch_num <= 0")}
UNION ALL SELECT 5, * FROM {live_customers_sql("batch_num <= 5")}
"""

STATE_AS_OF_TIMESTAMP = upserted_values_sql(
    "committed_at <= TIMESTAMP '2024-08-26 12:00:00'"
)

RESTORE_VERSION = "SELECT * FROM " + live_customers_sql(
    "batch_num <= 5 OR batch_num = (SELECT max(batch_num) FROM cdc_events)"
)

BAD_WRITE_RECOVERY = f"""
WITH loaded AS (
    SELECT batch_num, count(*) AS all_rows, sum(amount) AS all_amount,
           count(*) FILTER (amount > 0) AS good_rows,
           sum(amount) FILTER (amount > 0) AS good_amount,
           (all_rows - good_rows) * 10 > all_rows AS is_bad
    FROM {COMPLETED_ORDERS} GROUP BY batch_num),
judged AS (SELECT *, bool_or(is_bad) OVER (ORDER BY batch_num) AS reloaded FROM loaded)
SELECT batch_num, is_bad, reloaded, all_rows AS rows_before,
       if(reloaded, good_rows, all_rows) AS rows_after,
       if(reloaded, good_amount, all_amount) AS amount_after
FROM judged
"""

PINNED_REVENUE_RESTATEMENT = f"""
SELECT date_trunc('month', order_time)::DATE AS order_month, region,
       count(*) FILTER (batch_num <= 5) AS pinned_orders,
       sum(amount) FILTER (batch_num <= 5) AS pinned_revenue,
       count(*) AS current_orders, sum(amount) AS current_revenue
FROM {SILVER_ORDERS} GROUP BY ALL HAVING pinned_orders > 0
"""

CHANGE_FEED = f"""
WITH states AS {customer_versions_sql()},
new AS (SELECT customer_id, name, city, event_time, version FROM states),
old AS (
    SELECT customer_id, name, city, event_time, next_version AS version
    FROM states WHERE next_version IS NOT NULL),
images AS (
    SELECT *, true AS is_new FROM (FROM new EXCEPT FROM old)
    UNION ALL SELECT *, false FROM (FROM old EXCEPT FROM new))
SELECT customer_id, name, city, event_time,
       CASE WHEN count(*) OVER (PARTITION BY customer_id, version) = 2
            THEN if(is_new, 'update_postimage', 'update_preimage')
            ELSE if(is_new, 'insert', 'delete') END AS _change_type,
       version AS _commit_version
FROM images
"""

CHANGE_FEED_REPLICA = f"SELECT * FROM {live_customers_sql()}"

VERSION_DIFF = f"""
SELECT customer_id,
       CASE WHEN old.customer_id IS NULL THEN 'insert' WHEN new.customer_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       old.name AS old_name, old.city AS old_city, new.name AS new_name, new.city AS new_city
FROM {live_customers_sql("batch_num <= 5")} AS old FULL JOIN {live_customers_sql()} AS new
USING (customer_id)
WHERE change_kind <> 'update' OR (old.name, old.city) IS DISTINCT FROM (new.name, new.city)
"""

CHANGE_FEED_CITY_COUNTS = f"""
WITH states AS {customer_versions_sql()},
presence AS (
    SELECT version, city, customer_id, bool_or(is_new) AS is_in, bool_or(NOT is_new) AS was_in
    FROM (SELECT version, city, customer_id, true AS is_new FROM states
          UNION ALL SELECT next_version, city, customer_id, false FROM states)
    WHERE version IS NOT NULL GROUP BY ALL)
SELECT version, city, count(*) FILTER (NOT was_in) AS arrivals,
       count(*) FILTER (NOT is_in) AS departures, count(*) FILTER (is_in) AS customers
FROM presence GROUP BY version, city HAVING arrivals + departures > 0
"""

RETENTION_PREVIEW = f"""
SELECT id, batch_num, value, lead(batch_num) OVER in_order AS superseded_batch,
       lead(committed_at) OVER in_order AS superseded_at
FROM {UPDATE_LOG} WINDOW in_order AS (PARTITION BY id ORDER BY batch_num)
QUALIFY superseded_at <= (SELECT max(sent_at) FROM keyed_updates) - INTERVAL 168 HOUR
"""

RETENTION_PRUNE = f"""
SELECT * FROM {UPDATE_LOG} ANTI JOIN ({RETENTION_PREVIEW}) USING (id, batch_num)
"""

KEYLESS_CHANGE_FEED = """
SELECT *, 'insert' AS _change_type, dense_rank() OVER (ORDER BY batch_num) - 1 AS _commit_version
FROM sales_raw
UNION ALL
SELECT *, 'delete', (SELECT count(DISTINCT batch_num) FROM sales_raw)
FROM sales_raw WHERE amount > 0 IS NOT TRUE
"""
