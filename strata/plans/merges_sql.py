"""The results of :mod:`strata.plans.merges`, stated in DuckDB SQL."""

from strata.plans.shared_sql import UPDATE_COMMITS, UPDATE_LOG, latest_changes_sql


def upserted_values_sql(commit_filter: str = "true") -> str:
    """Build SQL for the table state after applying the commits matching ``commit_filter``."""
    return f"""
    WITH updates AS (
        SELECT id, arg_max_null(value, batch_num) AS value, min(committed_at) AS first_at,
               max(committed_at) AS last_at
        FROM {UPDATE_LOG} WHERE {commit_filter} GROUP BY id)
    SELECT id, CASE WHEN last_at IS NULL THEN keyed_target.value ELSE updates.value END AS value,
           coalesce(ingested_at, first_at) AS ingested_at,
           coalesce(last_at, updated_at) AS updated_at
    FROM keyed_target FULL JOIN updates USING (id)"""


STREAM_UPSERT = upserted_values_sql()

MERGE_UPSERT_BATCH = """
WITH source AS (
    SELECT id, value, max(sent_at) OVER () AS merged_at FROM keyed_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, value DESC NULLS LAST) = 1)
SELECT *, 'keep' AS merge_action FROM keyed_target ANTI JOIN source USING (id)
UNION ALL
SELECT id, source.value, ingested_at, merged_at, 'update' FROM keyed_target JOIN source USING (id)
UNION ALL
SELECT id, value, merged_at, merged_at, 'insert' FROM source ANTI JOIN keyed_target USING (id)
"""

MERGE_WITH_DELETES = f"""
WITH paired AS (
    SELECT customer_id, coalesce(NOT t.deleted, false) AS was_live,
           CASE WHEN s.sequence_num IS NULL THEN 'keep'
                WHEN t.sequence_num >= s.sequence_num THEN 'stale'
                WHEN s.deleted THEN if(was_live, 'delete', 'ignore')
                ELSE if(was_live, 'update', 'insert') END AS merge_action,
           CASE WHEN merge_action IN ('keep', 'stale') THEN t ELSE s END AS outcome
    FROM {latest_changes_sql("batch_num <= 5")} AS t FULL JOIN {latest_changes_sql("batch_num > 5")} AS s
    USING (customer_id))
SELECT customer_id, merge_action, NOT outcome.deleted AS is_live,
       CASE WHEN is_live THEN outcome.name END AS name,
       CASE WHEN is_live THEN outcome.city END AS city
FROM paired
"""

UPSERT_COMMIT_HISTORY = f"""
WITH inserts AS (
    SELECT id, min(batch_num) AS batch_num
    FROM keyed_updates ANTI JOIN keyed_target USING (id) GROUP BY id),
merges AS (
    SELECT batch_num, count(*) AS source_rows, count(DISTINCT id) AS ids,
           count(DISTINCT inserts.id) AS inserted_rows
    FROM keyed_updates LEFT JOIN inserts USING (id, batch_num) GROUP BY batch_num)
SELECT row_number() OVER so_far AS version, batch_num, committed_at, 'MERGE' AS operation,
       source_rows, inserted_rows, ids - inserted_rows AS updated_rows,
       ((SELECT count(*) FROM keyed_target) + sum(inserted_rows) OVER so_far)::BIGINT AS table_rows
FROM merges JOIN {UPDATE_COMMITS} USING (batch_num) WINDOW so_far AS (ORDER BY batch_num)
"""

DELETE_ERASED_CUSTOMERS = f"""
SELECT * FROM sales_raw ANTI JOIN (SELECT * FROM {latest_changes_sql()} WHERE deleted) USING (customer_id)
"""
