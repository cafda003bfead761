"""Sinks that are safe to rerun: tables, the ledger, the outbox and webhook delivery."""
