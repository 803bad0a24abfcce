"""The exact results of :mod:`strata.plans.storage_health`, stated in DuckDB SQL."""

_LIVE_FILES = "(SELECT * FROM data_files WHERE added_version IS NOT NULL AND removed_version IS NULL)"
_RETENTION_CUTOFF = "TIMESTAMP '2024-08-25 00:00:00'"


def _target_file_count_sql(size_bytes: str) -> str:
    return f"greatest(1, ({size_bytes} + 134217727) // 134217728)"


SMALL_FILE_REPORT = f"""
SELECT table_id, num_files, total AS size_bytes, total / num_files / 1024 AS avg_kb,
       avg_kb < 10240 AS small_file_problem,
       {_target_file_count_sql("total")} AS target_files
FROM (SELECT table_id, count(*) AS num_files, sum(size_bytes)::BIGINT AS total
      FROM {_LIVE_FILES} GROUP BY table_id)
"""

OVER_PARTITIONING_REPORT = f"""
WITH folders AS (
    SELECT table_id, sum(size_bytes)::BIGINT AS bytes FROM {_LIVE_FILES}
    WHERE partition_dir IS NOT NULL GROUP BY table_id, partition_dir)
SELECT table_id, count(*) AS folders, sum(bytes)::BIGINT AS size_bytes,
       max(bytes) AS largest_folder_bytes, sum({_target_file_count_sql("bytes")})::BIGINT AS fewest_files,
       {_target_file_count_sql("size_bytes")} AS files_without_folders,
       count(*) > 1 AND size_bytes / fewest_files / 1024 < 10240 AS over_partitioned
FROM folders GROUP BY table_id
"""

FILE_SKIPPING_PLAN = f"""
WITH files AS (
    SELECT *, (min_region > 'APAC' OR max_region < 'APAC'
               OR min_customer_id > 42 OR max_customer_id < 42) IS TRUE AS skipped
    FROM {_LIVE_FILES})
SELECT table_id, count(*) FILTER (NOT skipped) AS files_read,
       count(*) FILTER (skipped) AS files_skipped,
       sum(if(skipped, 0, size_bytes))::BIGINT AS bytes_read,
       sum(if(skipped, size_bytes, 0))::BIGINT AS bytes_skipped
FROM files GROUP BY table_id
"""

CLUSTERING_OVERLAP = f"""
WITH ranges AS (
    SELECT table_id, file_id, min_customer_id AS low, max_customer_id AS high
    FROM {_LIVE_FILES} WHERE min_customer_id <= max_customer_id),
per_file AS (
    SELECT a.table_id, count(*) FILTER (b.file_id > a.file_id) AS pairs,
           count(*) FILTER (b.low <= a.low) AS depth
    FROM ranges AS a JOIN ranges AS b
      ON a.table_id = b.table_id AND a.low <= b.high AND b.low <= a.high
    GROUP BY a.table_id, a.file_id)
SELECT table_id, count(*) AS ranged_files, sum(pairs)::BIGINT AS overlapping_pairs,
       max(depth) AS max_depth
FROM per_file GROUP BY table_id
"""

VACUUM_DRY_RUN = f"""
SELECT file_id, table_id, file_path, size_bytes, 'replaced' AS reason, removed_at AS unused_since
FROM data_files WHERE removed_version IS NOT NULL AND removed_at < {_RETENTION_CUTOFF}
UNION ALL
SELECT file_id, table_id, file_path, size_bytes, 'uncommitted', written_at
FROM data_files WHERE added_version IS NULL AND removed_version IS NULL AND written_at < {_RETENTION_CUTOFF}
"""

MAINTENANCE_DUE = f"""
WITH gains AS (
    SELECT table_id, count(*) - {_target_file_count_sql("sum(size_bytes)")} AS files, 0 AS bytes
    FROM {_LIVE_FILES} GROUP BY table_id, partition_dir HAVING avg(size_bytes) / 1024 < 10240
    UNION ALL SELECT table_id, 0, size_bytes FROM ({VACUUM_DRY_RUN}))
SELECT table_id, sum(files)::BIGINT AS files_saved, sum(bytes)::BIGINT AS bytes_freed,
       (SELECT max(committed_at) FROM commit_log
        WHERE table_id = gains.table_id AND operation = 'OPTIMIZE') AS compacted_at,
       (SELECT max(committed_at) FROM commit_log
        WHERE table_id = gains.table_id AND operation = 'VACUUM') AS cleaned_at
FROM gains GROUP BY table_id HAVING files_saved > 0 OR bytes_freed > 0
"""

VACUUM_TIME_TRAVEL_LOSS = f"""
WITH expired AS (
    SELECT * FROM data_files
    WHERE added_version IS NOT NULL AND removed_version IS NOT NULL AND removed_at < {_RETENTION_CUTOFF}),
commits AS (
    SELECT table_id, version, EXISTS (
        SELECT 1 FROM expired
        WHERE expired.table_id = commit_log.table_id
          AND added_version <= version AND version < removed_version) AS lost
    FROM commit_log),
judged AS (
    SELECT *, bool_or(lost) OVER (PARTITION BY table_id ORDER BY version DESC) AS unsafe
    FROM commits)
SELECT table_id, count(*) AS versions, count(*) FILTER (lost) AS lost_versions,
       min(version) FILTER (NOT unsafe) AS safe_from_version,
       (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM expired
        WHERE expired.table_id = judged.table_id) AS freed_bytes
FROM judged GROUP BY table_id
"""
