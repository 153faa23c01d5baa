-- Loads with at least one size that is not a decimal integer in the signed 32-bit range.
SELECT source_file, loaded_at, count(*) AS row_count,
       count(*) FILTER (WHERE NOT (size_bytes IS NULL
                  OR (regexp_full_match(size_bytes, '-?[0-9]+')
                      AND coalesce(TRY_CAST(size_bytes AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)))) AS bad_count
FROM build_manifest
GROUP BY source_file, loaded_at
HAVING bad_count > 0
