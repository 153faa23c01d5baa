-- Receipts the ledger lacks, receipts whose token differs, and ledger rows never receipted.
SELECT 'MISSING_IN_LEDGER' AS kind, r.bundle_id, r.request_token, r.publication_id
FROM publication_receipts r
WHERE NOT EXISTS (SELECT 1 FROM gateway_ledger l WHERE l.publication_id = r.publication_id)
UNION ALL
SELECT 'TOKEN_DIFFERS', r.bundle_id, l.request_token, r.publication_id
FROM publication_receipts r JOIN gateway_ledger l ON l.publication_id = r.publication_id
WHERE l.request_token IS DISTINCT FROM r.request_token
UNION ALL
SELECT 'RECEIPT_LOST', substr(l.request_token, 7), l.request_token, l.publication_id
FROM gateway_ledger l
WHERE starts_with(l.request_token, 'token-')
  AND NOT EXISTS (SELECT 1 FROM publication_receipts r WHERE r.request_token = l.request_token)
