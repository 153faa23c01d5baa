-- Ledger receipts, without descriptors, for publication ids held in the receipt store.
SELECT publication_id, request_token, status
FROM gateway_ledger
WHERE publication_id IN (SELECT publication_id FROM publication_receipts WHERE publication_id IS NOT NULL)
