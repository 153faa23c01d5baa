"""DataFrame-to-DataFrame steps of reconciliation, admission, signing and publishing."""
