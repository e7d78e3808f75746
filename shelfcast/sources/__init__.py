"""Readers and writers of the ledger tables and exported results."""
