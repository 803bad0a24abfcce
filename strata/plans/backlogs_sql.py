"""The results of :mod:`strata.plans.backlogs`, stated in DuckDB SQL."""

from strata.plans.shared_sql import (
    SILVER_ORDERS,
    UPDATE_COMMITS,
    UPDATE_LOG,
    WINDOWED_PAYMENTS,
)


def _step_report_sql(job_name: str, source_table: str, snapshot_sql: str) -> str:
    return f"""
    SELECT '{job_name}' AS job, step AS batch_num, input_rows, waiting_rows, table_rows, table_total
    FROM (SELECT batch_num AS step, count(*) AS input_rows,
                 (sum(count(*)) OVER (ORDER BY batch_num DESC) - count(*))::BIGINT AS waiting_rows
          FROM {source_table} GROUP BY batch_num),
    LATERAL (SELECT count(*) AS table_rows, sum(value)::DOUBLE AS table_total
             FROM ({snapshot_sql}))"""


_SILVER = f"SELECT amount AS value FROM {SILVER_ORDERS} WHERE batch_num <= step"
_UPSERTED = f"""
    SELECT arg_max_null(value, turn) AS value
    FROM (SELECT id, value, -1e10 AS turn FROM keyed_target
          UNION ALL SELECT id, value, batch_num FROM {UPDATE_LOG})
    WHERE turn <= step GROUP BY id"""
_CLOSED_WINDOWS = f"""
    SELECT sum(amount) AS value FROM {WINDOWED_PAYMENTS}
    WHERE NOT late AND window_end <= (
        SELECT max(event_time) - INTERVAL 1 MINUTE FROM spend_events WHERE batch_num <= step)
    GROUP BY window_start, user_id"""

BACKLOG_CATCH_UP = f"""
{_step_report_sql("silver", "order_feed", _SILVER)}
UNION ALL {_step_report_sql("upsert", "keyed_updates", _UPSERTED)}
UNION ALL {_step_report_sql("windows", "spend_events", _CLOSED_WINDOWS)}
"""

# The columns of the maintenance report that do not depend on the writer.
ROWS_AFTER_EACH_MAINTENANCE = f"""
WITH writes AS (
    SELECT id, -1e10 AS turn, '-infinity'::TIMESTAMP AS written_at FROM keyed_target
    UNION ALL SELECT id, batch_num, committed_at FROM {UPDATE_LOG}),
states AS (
    SELECT batch_num, committed_at, id, min(written_at) AS first_at, max(written_at) AS last_at
    FROM {UPDATE_COMMITS} JOIN writes ON turn <= batch_num GROUP BY ALL)
SELECT batch_num, committed_at, count(*) AS table_rows,
       count(*) FILTER (if(isinf(last_at), updated_at, last_at) = committed_at) AS fresh_rows,
       count(*) FILTER (first_at <= committed_at - INTERVAL 168 HOUR) AS week_ago_rows
FROM states LEFT JOIN keyed_target USING (id) GROUP BY ALL
"""
