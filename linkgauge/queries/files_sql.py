"""DuckDB reference SQL for the landing directory queries that only need file metadata."""

_MANIFEST_CTE = r"""
manifest AS (
    SELECT file_path[9:] AS file_name, floor(epoch(modified_at))::BIGINT AS mtime_s,
           octet_length(content)::BIGINT AS size_bytes, modified_at
    FROM landing_files WHERE regexp_full_match(file_path, 'traffic/[^./][^/]*\.(xlsx|xls|csv)'))"""

FILE_MANIFEST = (
    f"WITH {_MANIFEST_CTE} SELECT file_name, mtime_s, size_bytes FROM manifest"
)

PENDING_FILES = f"""
WITH {_MANIFEST_CTE}
SELECT file_name, mtime_s, size_bytes, file_name IN (SELECT file_name FROM processed_files) AS is_rewritten,
       row_number() OVER (ORDER BY modified_at DESC, file_name) = 1 AS is_latest
FROM manifest ANTI JOIN processed_files USING (file_name, mtime_s, size_bytes)"""

COMMIT_LEDGER = f"""
WITH {_MANIFEST_CTE}
SELECT file_name, mtime_s, size_bytes, bool_and(is_new) AS is_new
FROM (SELECT file_name, mtime_s, size_bytes, true AS is_new FROM manifest
      UNION ALL SELECT file_name, mtime_s, size_bytes, false FROM processed_files)
GROUP BY ALL"""
