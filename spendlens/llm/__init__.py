"""Operators that prepare training text: scoring, deduplication, decontamination, formatting and packing.

Every operator takes DataFrames and column names, keeps whole texts, and runs
its work in Spark tasks.  :mod:`spendlens.llm.jobs` applies them to the tables
of a folder.
"""
