-- Bundle totals over the loads that had arrived by 2026-07-01T00:00:00Z.
WITH loads AS (
  SELECT source_file, loaded_at,
         bool_and(size_bytes IS NULL
                  OR (regexp_full_match(size_bytes, '-?[0-9]+')
                      AND coalesce(TRY_CAST(size_bytes AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false))) AS clean
  FROM build_manifest WHERE loaded_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
  GROUP BY source_file, loaded_at
),
clean_rows AS (
  SELECT m.source_file, m.loaded_at, m.entry_id, m.bundle_id, m.component_id, m.version,
         CAST(m.size_bytes AS BIGINT) AS size_bytes, m.record_type, m.supersedes_id, m.recorded_at
  FROM (SELECT * FROM build_manifest WHERE loaded_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00') m
  JOIN loads l ON m.source_file = l.source_file AND m.loaded_at = l.loaded_at
  WHERE l.clean
),
deduplicated AS (
  SELECT DISTINCT entry_id, bundle_id, component_id, version, size_bytes, record_type, supersedes_id, recorded_at
  FROM clean_rows
),
live AS (
  SELECT * FROM deduplicated
  WHERE record_type = 'BUILD'
    AND entry_id NOT IN (SELECT supersedes_id FROM deduplicated WHERE record_type = 'WITHDRAWAL')
)
SELECT bundle_id, count(*) AS artifact_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM live
GROUP BY bundle_id
ORDER BY bundle_id NULLS LAST
