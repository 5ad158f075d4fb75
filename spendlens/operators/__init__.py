"""Ledger construction and indicators, each a lazy DataFrame transformation."""
