"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

COMPLETED_ORDERS = "(SELECT * FROM order_feed WHERE status = 'COMPLETED')"
SILVER_ORDERS = "(SELECT * FROM order_feed WHERE status = 'COMPLETED' AND amount > 0)"
REGION_IS_KNOWN = "coalesce(region IN ('APAC', 'EMEA', 'AMER', 'LATAM'), false)"

CHANGES = "(SELECT *, coalesce(operation = 'DELETE', false) AS deleted FROM cdc_events)"
_TIE_BREAK = "deleted DESC, name DESC NULLS LAST, city DESC NULLS LAST, event_time DESC NULLS LAST"

UPDATE_COMMITS = """(
    SELECT batch_num, max(max(sent_at)) OVER (ORDER BY batch_num) AS committed_at
    FROM keyed_updates GROUP BY batch_num)"""
UPDATE_LOG = f"""(
    SELECT id, batch_num, value, committed_at
    FROM keyed_updates JOIN {UPDATE_COMMITS} USING (batch_num)
    QUALIFY row_number() OVER (
        PARTITION BY id, batch_num ORDER BY sent_at DESC, value DESC NULLS LAST) = 1)"""

WINDOWED_PAYMENTS = """(
    SELECT *, coalesce(window_end <= watermark, false) AS late
    FROM (
        SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
               window_start + INTERVAL 30 SECOND AS window_end,
               seen - INTERVAL 1 MINUTE AS watermark
        FROM spend_events JOIN (
            SELECT batch_num, max(max(event_time)) OVER (
                ORDER BY batch_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
            FROM spend_events GROUP BY batch_num) USING (batch_num)
        WHERE event_time IS NOT NULL))"""


def customer_tier_sql(revenue: str) -> str:
    return f"""CASE WHEN round({revenue}, 2) > 5000 THEN 'PLATINUM'
        WHEN round({revenue}, 2) > 2000 THEN 'GOLD'
        WHEN round({revenue}, 2) > 500 THEN 'SILVER' ELSE 'STANDARD' END"""


def gold(silver: str) -> str:
    return f"""
    SELECT customer_id, region, sum(amount) AS total_revenue, count(*) AS total_orders,
           sum(amount) / count(*) AS avg_order_value, {customer_tier_sql("sum(amount)")} AS customer_tier
    FROM {silver} GROUP BY customer_id, region"""


def counted(changes: str = CHANGES) -> str:
    """Build a subquery that deduplicates CDC events by customer and sequence number."""
    return f"""(SELECT * FROM {changes} QUALIFY row_number() OVER (
        PARTITION BY customer_id, sequence_num ORDER BY {_TIE_BREAK}) = 1)"""


def latest_changes_sql(predicate: str = "true", changes: str = CHANGES) -> str:
    """Build a subquery for each customer's latest CDC event among those matching ``predicate``."""
    return f"""(SELECT * FROM {changes} WHERE {predicate} QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY sequence_num DESC, {_TIE_BREAK}) = 1)"""


def live_customers_sql(predicate: str = "true") -> str:
    return f"(SELECT customer_id, name, city, event_time FROM {latest_changes_sql(predicate)} WHERE NOT deleted)"


def customer_versions_sql() -> str:
    """Build a subquery for the customer snapshot after each batch, with the next batch number."""
    return f"""(
    SELECT * FROM (
        SELECT version, next_version, customer_id, name, city, event_time, deleted
        FROM (SELECT batch_num::BIGINT AS version,
                     lead(batch_num::BIGINT) OVER (ORDER BY batch_num) AS next_version
              FROM cdc_events GROUP BY batch_num)
        JOIN {CHANGES} ON batch_num <= version
        QUALIFY row_number() OVER (
            PARTITION BY version, customer_id ORDER BY sequence_num DESC, {_TIE_BREAK}) = 1)
    WHERE NOT deleted)"""


def history(
    tracked_columns: tuple[str, ...] = ("name", "city"), changes: str = CHANGES
) -> str:
    is_unchanged = " AND ".join(
        f"{c} IS NOT DISTINCT FROM lag({c}) OVER in_order" for c in tracked_columns
    )
    return f"""(
    SELECT customer_id, name, city, event_time, sequence_num AS __START_AT,
           lead(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS __END_AT
    FROM (
        SELECT * FROM {counted(changes)}
        WINDOW in_order AS (PARTITION BY customer_id ORDER BY sequence_num)
        QUALIFY deleted OR lag(deleted, 1, true) OVER in_order OR NOT ({is_unchanged}))
    QUALIFY NOT deleted)"""


def json_objects_sql(table: str) -> str:
    """Build a subquery that parses each raw line into ``doc``, null unless it is a JSON object."""
    return f"""(
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
    FROM (SELECT *, try_cast(raw_line AS JSON) AS parsed FROM {table}))"""


def _json_field(name: str, json_types: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{name}') IN ({json_types})
        THEN try_cast(json_extract_string(doc, '$.{name}') AS {sql_type}) END"""


def _integer_field(name: str) -> str:
    return _json_field(name, "'BIGINT', 'UBIGINT'", "BIGINT")


def _string_field(name: str) -> str:
    return _json_field(name, "'VARCHAR'", "VARCHAR")


_AMOUNT_FIELD = _json_field("amount", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}"

LANDED_ORDERS = f"""(
    SELECT line_id, file_name, batch_num, raw_line, doc IS NULL AS corrupt,
           {_integer_field("order_id")} AS order_id,
           CASE WHEN regexp_full_match({_string_field("order_time")}, '{_TIMESTAMP_PATTERN}')
               THEN try_cast({_string_field("order_time")} AS TIMESTAMP) END AS order_time,
           {_integer_field("customer_id")} AS customer_id, {_AMOUNT_FIELD} AS amount,
           {_string_field("region")} AS region, {_string_field("status")} AS status
    FROM {json_objects_sql("order_landing")})"""

LANDED_CHANGES = f"""(
    SELECT line_id, {_integer_field("customer_id")} AS customer_id, {_string_field("name")} AS name,
           {_string_field("city")} AS city,
           CASE {_string_field("op")} WHEN 'i' THEN 'INSERT' WHEN 'u' THEN 'UPDATE'
               WHEN 'd' THEN 'DELETE' END AS operation,
           {_integer_field("ts_ms")} AS sequence_num,
           CASE WHEN sequence_num BETWEEN -62135596800000 AND 253402300799999
               THEN epoch_ms(sequence_num) END AS event_time,
           CASE WHEN doc IS NULL THEN 'not_object' WHEN customer_id IS NULL THEN 'no_key'
               WHEN sequence_num IS NULL THEN 'no_sequence'
               WHEN operation IS NULL THEN 'bad_op' END AS problem
    FROM {json_objects_sql("cdc_landing")})"""
