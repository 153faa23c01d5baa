-- Per key id in the key table or the receipt store: status and number of stored receipts.
WITH ids AS (
  SELECT key_id FROM signing_keys UNION SELECT key_id FROM publication_receipts
)
SELECT i.key_id, k.status AS key_status,
       (SELECT count(*) FROM publication_receipts r WHERE r.key_id IS NOT DISTINCT FROM i.key_id) AS receipts
FROM ids i LEFT JOIN signing_keys k ON k.key_id = i.key_id
