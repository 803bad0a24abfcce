"""The results of :mod:`strata.plans.change_capture`, stated in DuckDB SQL."""

from strata.plans.shared_sql import (
    CHANGES,
    LANDED_CHANGES,
    history,
    live_customers_sql,
    latest_changes_sql,
)

_VALID_LINES = f"""(
    SELECT *, operation = 'DELETE' AS deleted FROM {LANDED_CHANGES} WHERE problem IS NULL)"""
_EARLIER_CHANGES = f"""(
    SELECT * FROM {CHANGES} WHERE batch_num < (SELECT max(batch_num) FROM cdc_events))"""

CDC_RUN = f"""
SELECT 'scd1' AS target, *, NULL::BIGINT AS __START_AT, NULL::BIGINT AS __END_AT
FROM {live_customers_sql()}
UNION ALL
SELECT 'scd2', * FROM {history(("name", "city", "event_time"))}
"""

CDC_JSON_SCD1_STREAM = f"""
SELECT customer_id, name, city, sequence_num AS ts_ms
FROM {latest_changes_sql(changes=_VALID_LINES)} WHERE NOT deleted
"""

CDC_JSON_SCD2_STREAM = (
    f"SELECT * EXCLUDE (event_time) FROM {history(changes=_VALID_LINES)}"
)

CDC_JSON_PARSE = f"SELECT * FROM {LANDED_CHANGES}"

SCD1_BACKFILL = f"SELECT * FROM {live_customers_sql()}"

SCD2_TRACKED_COLUMNS = f"SELECT *, __END_AT IS NULL AS is_current FROM {history()}"

SCD2_LATE_EVENT_REPAIR = f"""
WITH old AS {history(changes=_EARLIER_CHANGES)}, new AS {history()}
SELECT customer_id, __START_AT, 'added' AS change_kind, name, city, __END_AT
FROM new ANTI JOIN old USING (customer_id, __START_AT)
UNION ALL
SELECT customer_id, __START_AT, 'removed', name, city, __END_AT
FROM old ANTI JOIN new USING (customer_id, __START_AT)
UNION ALL
SELECT customer_id, __START_AT, 'modified', new.name, new.city, new.__END_AT
FROM new JOIN old USING (customer_id, __START_AT)
WHERE (new.name, new.city, new.__END_AT) IS DISTINCT FROM (old.name, old.city, old.__END_AT)
"""

SCD2_AS_OF_SEQUENCE = f"""
SELECT customer_id, name, city, __START_AT, __END_AT, __END_AT IS NULL AS is_current
FROM {history()} JOIN (SELECT max(sequence_num) AS point FROM cdc_events WHERE batch_num <= 5)
  ON __START_AT <= point AND (__END_AT IS NULL OR __END_AT > point)
"""
