-- Publications in the ledger and distinct tokens among them.
SELECT count(*) AS publications, count(DISTINCT request_token) AS tokens FROM gateway_ledger
