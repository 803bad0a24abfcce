"""The results of :mod:`strata.plans.audits`, stated in DuckDB SQL."""


def _metric_sql(name: str) -> str:
    metric_expr = f"operation_metrics['{name}']"
    return f"CASE WHEN regexp_full_match({metric_expr}, '[0-9]{{1,15}}') THEN {metric_expr}::BIGINT END"


_PROGRESS_EVENTS = """(
    SELECT DISTINCT ON (event_id) * FROM run_events
    WHERE event_type = 'flow_progress' AND table_id IS NOT NULL)"""

DELETE_AUDIT = f"""
SELECT table_id, user_name, count(*) AS deletes, sum(deleted)::BIGINT AS deleted_rows,
       count(*) - count(deleted) AS unknown_counts, min(committed_at) AS first_at,
       max(committed_at) AS last_at, max(version) AS last_version
FROM (SELECT *, {_metric_sql("numDeletedRows")} AS deleted FROM commit_log WHERE operation = 'DELETE')
GROUP BY table_id, user_name
"""

HISTORY_OPERATION_SUMMARY = f"""
WITH summary AS (
    SELECT table_id, operation, count(*) AS commits,
           sum({_metric_sql("numOutputRows")})::BIGINT AS output_rows,
           sum({_metric_sql("numAddedFiles")})::BIGINT AS files_added,
           sum({_metric_sql("numRemovedFiles")})::BIGINT AS files_removed,
           max(version) AS last_version, arg_max(committed_at, version) AS last_at,
           arg_max_null(user_name, version) AS last_user
    FROM commit_log GROUP BY table_id, operation)
SELECT *, (SELECT count(*) FROM commit_log
           WHERE table_id = summary.table_id AND version > last_version) AS commits_since
FROM summary
"""

SUSPECT_COMMITS = f"""
WITH commits AS (
    SELECT *, {_metric_sql("numOutputRows")} AS output_rows,
           lag(version) OVER (PARTITION BY table_id ORDER BY version) AS restore_to
    FROM commit_log)
SELECT table_id, version, committed_at, user_name, output_rows,
       median(output_rows::DOUBLE) OVER recent AS usual_rows, restore_to
FROM commits
WHERE operation IN ('WRITE', 'STREAMING UPDATE', 'MERGE') AND output_rows IS NOT NULL
WINDOW recent AS (PARTITION BY table_id ORDER BY version ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 5
    AND (output_rows > 10 * usual_rows OR output_rows < usual_rows / 10)
"""

EVENT_LOG_FLOW_PROGRESS = f"""
SELECT run_id, table_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       coalesce(sum(rows_written), 0)::BIGINT AS rows_written,
       coalesce(sum(bytes_written), 0)::BIGINT AS bytes_written,
       coalesce(sum(list_sum([entry.failed FOR entry IN expectations])), 0)::BIGINT AS violations,
       last(status ORDER BY logged_at, event_id) AS final_status
FROM {_PROGRESS_EVENTS} GROUP BY run_id, table_id
"""

EVENT_LOG_QUALITY_TREND = f"""
WITH weekly AS (
    SELECT table_id, entry.name AS rule_name, date_trunc('week', logged_at)::DATE AS week_start,
           coalesce(sum(entry.passed), 0)::BIGINT AS passed,
           coalesce(sum(entry.failed), 0)::BIGINT AS failed
    FROM (SELECT table_id, logged_at, unnest(expectations) AS entry FROM {_PROGRESS_EVENTS})
    WHERE entry.name IS NOT NULL GROUP BY ALL),
rates AS (SELECT *, failed / nullif(passed + failed, 0) AS failure_rate FROM weekly)
SELECT *, lag(failure_rate) OVER (
    PARTITION BY table_id, rule_name ORDER BY week_start) AS previous_rate
FROM rates
"""

LINEAGE_DOWNSTREAM = """
WITH RECURSIVE links AS (
    SELECT DISTINCT input_table_id AS source, table_id AS target FROM run_events
    WHERE event_type = 'flow_definition' AND input_table_id <> table_id),
paths (source, target, hops) AS (
    SELECT source, target, 1 FROM links
    UNION
    SELECT paths.source, links.target, hops + 1
    FROM paths JOIN links ON links.source = paths.target
    WHERE hops < (SELECT count(DISTINCT target) FROM links))
SELECT source AS table_id, target AS downstream_table_id, min(hops) AS hops
FROM paths WHERE source <> target GROUP BY ALL
"""

FAILED_RUN_IMPACT = f"""
WITH failed AS (
    SELECT table_id AS failed_table_id, run_id AS failed_run_id, logged_at AS failed_at
    FROM {_PROGRESS_EVENTS}
    QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY logged_at DESC, event_id DESC) = 1
        AND status = 'FAILED'),
stale AS (
    SELECT failed_table_id AS table_id, *, 0 AS hops FROM failed
    UNION ALL
    SELECT downstream_table_id, failed.*, hops
    FROM failed JOIN ({LINEAGE_DOWNSTREAM}) ON table_id = failed_table_id)
SELECT * FROM stale
QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY hops, failed_table_id) = 1
"""
