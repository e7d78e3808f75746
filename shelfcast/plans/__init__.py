"""Composed jobs: each reads the ledger tables under a root folder and returns a result table."""
