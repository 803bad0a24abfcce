"""The results of :mod:`strata.plans.medallion`, stated in DuckDB SQL."""

from strata.plans.shared_sql import (
    LANDED_ORDERS,
    REGION_IS_KNOWN,
    SILVER_ORDERS,
    gold,
    json_objects_sql,
)

MEDALLION_RUN = gold(SILVER_ORDERS)

MEDALLION_FROM_FILES = f"""
WITH completed AS (SELECT * FROM {LANDED_ORDERS} WHERE status = 'COMPLETED'),
silver AS (
    SELECT * FROM completed
    WHERE amount > 0 AND batch_num < ALL (SELECT batch_num FROM completed WHERE order_id IS NULL))
{gold("silver")}
"""

FAIL_GATE_RESUME = gold(f"""(SELECT * FROM {LANDED_ORDERS}
    WHERE status = 'COMPLETED' AND amount > 0 AND order_id IS NOT NULL)""")

STREAM_RESTORE_RERUN = f"""
SELECT gold.*, undone_orders, reloaded_orders
FROM ({gold(SILVER_ORDERS)}) AS gold JOIN (
    SELECT customer_id, region, count(*) FILTER (batch_num > 5) AS undone_orders,
           count(*) FILTER (batch_num > 5 AND amount > 0) AS reloaded_orders
    FROM order_feed WHERE status = 'COMPLETED' GROUP BY ALL) AS later
ON (gold.customer_id, gold.region) IS NOT DISTINCT FROM (later.customer_id, later.region)
"""

ORDER_CORRECTIONS_RUN = f"""
WITH winners AS (
    SELECT *, CASE WHEN status = 'COMPLETED' AND amount > 0
        THEN (customer_id, region, amount) END AS counted
    FROM order_feed QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, batch_num
        ORDER BY (status IS DISTINCT FROM 'COMPLETED') DESC, order_time DESC NULLS LAST,
                 amount DESC NULLS LAST, customer_id DESC NULLS LAST, region DESC NULLS LAST)),
ever_counted AS (
    SELECT *, lead(batch_num) OVER later IS NULL AS is_final,
           NOT is_final AND lead(counted) OVER later IS DISTINCT FROM counted AS is_retracted
    FROM winners WINDOW later AS (PARTITION BY order_id ORDER BY batch_num)
    QUALIFY counted IS NOT NULL)
SELECT gold.*, retractions
FROM ({gold("(FROM ever_counted WHERE is_final)")}) AS gold JOIN (
    SELECT customer_id, region, count(*) FILTER (is_retracted) AS retractions
    FROM ever_counted GROUP BY ALL) AS pairs
ON (gold.customer_id, gold.region) IS NOT DISTINCT FROM (pairs.customer_id, pairs.region)
"""

BRONZE_JSON_INGEST = f"SELECT * EXCLUDE (batch_num) FROM {LANDED_ORDERS}"

LANDED_SCHEMA_CHECK = f"""
WITH fields AS (
    SELECT line_id, batch_num, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type,
           CASE WHEN field.key IN ('order_id', 'customer_id', 'amount') THEN 'number'
                WHEN field.key IN ('order_time', 'region', 'status') THEN 'string' END AS declared
    FROM {json_objects_sql("order_landing")}, json_each(doc) AS field)
SELECT field_name, json_type, count(DISTINCT line_id) AS line_count, min(batch_num) AS first_batch,
       CASE WHEN declared IS NULL THEN 'new_field' WHEN json_type IN (declared, 'null') THEN 'ok'
            ELSE 'wrong_type' END AS verdict
FROM fields GROUP BY field_name, json_type, declared
"""

SILVER_ORDERS_STREAM = f"""
SELECT order_id, order_time, customer_id, amount, region, {REGION_IS_KNOWN} AS region_known
FROM {SILVER_ORDERS}
"""

SILVER_ORDERS_DEDUP = """
SELECT order_id, order_time, customer_id, amount, region, batch_num,
       count(*) OVER (PARTITION BY order_id) AS copies
FROM order_feed
QUALIFY status = 'COMPLETED' AND amount > 0 AND 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY batch_num DESC, (status IS DISTINCT FROM 'COMPLETED') DESC, order_time DESC NULLS LAST,
             amount DESC NULLS LAST, customer_id DESC NULLS LAST, region DESC NULLS LAST)
"""

MULTI_SINK_ORDERS_STREAM = """
SELECT CASE WHEN status IS DISTINCT FROM 'COMPLETED' THEN 'not_completed'
            WHEN amount > 0 THEN 'silver' ELSE 'rejected' END AS sink, *
FROM order_feed
"""

LAYER_RECONCILIATION = f"""
SELECT batch_num, count(*) AS bronze_rows,
       count(*) FILTER (sink = 'not_completed') AS filtered_rows,
       count(*) FILTER (sink = 'rejected') AS dropped_rows,
       count(*) FILTER (sink = 'silver') AS silver_rows,
       count(*) FILTER (sink = 'silver' AND NOT {REGION_IS_KNOWN}) AS flagged_rows,
       coalesce(sum(amount) FILTER (sink = 'silver'), 0) AS silver_revenue,
       count(DISTINCT (customer_id, region)) FILTER (sink = 'silver') AS gold_groups
FROM ({MULTI_SINK_ORDERS_STREAM}) GROUP BY batch_num
"""
