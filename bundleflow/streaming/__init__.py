"""Structured Streaming versions of manifest loading, reconciliation and admission.

Each stream runs its batch job inside ``foreachBatch`` against persistent tables, with the
stream's checkpoint recording which input files were consumed. Every batch is idempotent
(loads and tokens already present are skipped; admission outcomes are stored per batch id
and reused on a retry), so a restart neither drops nor repeats work. No watermark is used:
withdrawals and tokens must be remembered forever.
"""
