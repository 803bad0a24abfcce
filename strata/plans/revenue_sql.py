"""The exact results of :mod:`strata.plans.revenue`, stated in DuckDB SQL."""

from strata.plans.shared_sql import (
    SILVER_ORDERS,
    counted,
    gold,
    live_customers_sql,
    customer_tier_sql,
    latest_changes_sql,
)

_CUSTOMER_STATE = (
    "CASE WHEN deleted THEN 'deleted' WHEN NOT deleted THEN 'live' ELSE 'unknown' END"
)

GOLD_CUSTOMER_REVENUE = gold(SILVER_ORDERS)

GOLD_INCREMENTAL_REFRESH = f"""
WITH earlier AS (
    SELECT * FROM {SILVER_ORDERS} WHERE batch_num < (SELECT max(batch_num) FROM order_feed))
SELECT new.*, new.total_orders - coalesce(old.total_orders, 0) AS added_orders,
       old.customer_tier AS previous_tier
FROM ({GOLD_CUSTOMER_REVENUE}) AS new LEFT JOIN ({gold("earlier")}) AS old
  ON new.customer_id IS NOT DISTINCT FROM old.customer_id
 AND new.region IS NOT DISTINCT FROM old.region
WHERE added_orders > 0
"""

GOLD_TIER_TRANSITIONS = f"""
WITH totals AS (
    SELECT batch_num, sum(sum(amount)) OVER so_far AS after_batch,
           sum(sum(amount)) OVER (
               so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_batch
    FROM {SILVER_ORDERS} GROUP BY customer_id, region, batch_num
    WINDOW so_far AS (PARTITION BY customer_id, region ORDER BY batch_num))
SELECT batch_num,
       CASE WHEN before_batch IS NULL THEN 'NONE' ELSE {customer_tier_sql("before_batch")} END AS from_tier,
       {customer_tier_sql("after_batch")} AS to_tier, count(*) AS group_count
FROM totals WHERE from_tier <> to_tier GROUP BY ALL
"""

GOLD_WITH_CURRENT_CUSTOMER = f"""
SELECT customer_id, region, total_revenue, total_orders, customer_tier, {_CUSTOMER_STATE} AS customer_state,
       CASE WHEN NOT deleted THEN name END AS name, CASE WHEN NOT deleted THEN city END AS city
FROM ({GOLD_CUSTOMER_REVENUE}) LEFT JOIN {latest_changes_sql()} USING (customer_id)
"""

ORDERS_WITH_CITY_AT_ORDER_TIME = f"""
WITH changes AS {counted()},
highest_so_far AS (
    SELECT DISTINCT customer_id, event_time,
           max(sequence_num) OVER (PARTITION BY customer_id ORDER BY event_time) AS sequence_num
    FROM changes WHERE event_time IS NOT NULL),
placed AS (
    SELECT orders.*, known.sequence_num
    FROM {SILVER_ORDERS} AS orders ASOF LEFT JOIN highest_so_far AS known
      ON orders.customer_id = known.customer_id AND orders.order_time >= known.event_time)
SELECT order_id, order_time, customer_id, amount, {_CUSTOMER_STATE} AS customer_state,
       CASE WHEN NOT deleted THEN city END AS city, sequence_num
FROM placed LEFT JOIN changes USING (customer_id, sequence_num)
"""

CITY_REVENUE_STREAM = f"""
SELECT date_trunc('month', order_time)::DATE AS order_month, city, count(*) AS orders,
       sum(amount) AS revenue
FROM {SILVER_ORDERS} LEFT JOIN {live_customers_sql()} USING (customer_id) GROUP BY ALL
"""
