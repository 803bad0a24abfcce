"""The results of :mod:`strata.plans.quality`, stated in DuckDB SQL."""

from strata.plans.shared_sql import (
    COMPLETED_ORDERS,
    LANDED_ORDERS,
    REGION_IS_KNOWN,
    SILVER_ORDERS,
)

_RULES = (
    ("order_id must not be null", "fail", "order_id IS NOT NULL"),
    ("amount must be positive", "drop", "coalesce(amount > 0, false)"),
    ("region is known", "warn", REGION_IS_KNOWN),
)

EXPECTATION_METRICS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS rule_name, '{action}' AS on_violation, count(*) FILTER ({predicate}) AS passed,
        count(*) FILTER (NOT ({predicate})) AS failed FROM {COMPLETED_ORDERS}"""
    for name, action, predicate in _RULES
)

_VIOLATED_RULES = ", ".join(
    f"CASE WHEN NOT ({predicate}) THEN '{name}' END" for name, _, predicate in _RULES
)

EXPECTATION_QUARANTINE = f"""
SELECT * EXCLUDE (status), concat_ws('; ', {_VIOLATED_RULES}) AS broken_rules,
       (amount > 0) IS NOT TRUE AS dropped
FROM {COMPLETED_ORDERS} WHERE broken_rules <> ''
"""

_RULE_METRICS_PER_BATCH = "\nUNION ALL\n".join(
    f"""SELECT batch_num, '{name}' AS rule_name, count(*) AS checked,
        count(*) FILTER (NOT ({predicate})) AS failed FROM {COMPLETED_ORDERS} GROUP BY batch_num"""
    for name, _, predicate in _RULES
)

EXPECTATION_TREND = f"""
SELECT *, failed / checked AS failure_rate, lag(failed / checked) OVER so_far AS previous_rate,
       (sum(failed) OVER so_far)::BIGINT AS failed_so_far
FROM ({_RULE_METRICS_PER_BATCH}) WINDOW so_far AS (PARTITION BY rule_name ORDER BY batch_num)
"""

EXPECTATION_FAIL_GATE = f"""
WITH files AS (
    SELECT batch_num, file_name, count(*) FILTER (status = 'COMPLETED') AS checked_lines,
           count(*) FILTER (status = 'COMPLETED' AND order_id IS NULL) AS violations
    FROM {LANDED_ORDERS} GROUP BY batch_num, file_name)
SELECT *, CASE sign(batch_num - (SELECT min(batch_num) FROM files WHERE violations > 0))
              WHEN 0 THEN 'failed' WHEN 1 THEN 'not_run' ELSE 'loaded' END AS outcome
FROM files
"""

UNKNOWN_REGION_REVIEW = f"""
SELECT region, count(*) AS orders, sum(amount) AS revenue, count(DISTINCT customer_id) AS customers,
       min(batch_num) AS first_batch, max(batch_num) AS last_batch
FROM {SILVER_ORDERS} WHERE NOT {REGION_IS_KNOWN} GROUP BY region
"""
