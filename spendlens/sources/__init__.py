"""Readers and writers: raw tables, zipped CSV declarations and the ledger store."""
