-- Distinct rows over the eight manifest columns of clean loads.
WITH loads AS (
  SELECT source_file, loaded_at,
         bool_and(size_bytes IS NULL
                  OR (regexp_full_match(size_bytes, '-?[0-9]+')
                      AND coalesce(TRY_CAST(size_bytes AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false))) AS clean
  FROM build_manifest
  GROUP BY source_file, loaded_at
),
clean_rows AS (
  SELECT m.source_file, m.loaded_at, m.entry_id, m.bundle_id, m.component_id, m.version,
         CAST(m.size_bytes AS BIGINT) AS size_bytes, m.record_type, m.supersedes_id, m.recorded_at
  FROM build_manifest m
  JOIN loads l ON m.source_file = l.source_file AND m.loaded_at = l.loaded_at
  WHERE l.clean
),
deduplicated AS (
  SELECT DISTINCT entry_id, bundle_id, component_id, version, size_bytes, record_type, supersedes_id, recorded_at
  FROM clean_rows
)
SELECT * FROM deduplicated
