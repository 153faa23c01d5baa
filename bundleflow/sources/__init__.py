"""Readers and writers for manifests, key metadata, receipt stores and gateway ledgers."""
