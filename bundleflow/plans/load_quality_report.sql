-- Per load: rows, failing sizes, ignored record types, NULL ids, withdrawals, clean flag.
SELECT source_file, loaded_at,
       count(*) AS row_count,
       count(*) FILTER (WHERE NOT (size_bytes IS NULL
            OR (regexp_full_match(size_bytes, '-?[0-9]+')
                AND coalesce(TRY_CAST(size_bytes AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)))) AS bad_sizes,
       count(*) FILTER (WHERE record_type IS NULL OR record_type NOT IN ('BUILD', 'WITHDRAWAL')) AS unrecognized_types,
       count(*) FILTER (WHERE entry_id IS NULL) AS null_entry_ids,
       count(*) FILTER (WHERE bundle_id IS NULL) AS null_bundle_ids,
       count(*) FILTER (WHERE record_type = 'WITHDRAWAL') AS withdrawals,
       count(*) FILTER (WHERE NOT (size_bytes IS NULL
            OR (regexp_full_match(size_bytes, '-?[0-9]+')
                AND coalesce(TRY_CAST(size_bytes AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)))) = 0 AS clean
FROM build_manifest
GROUP BY source_file, loaded_at
