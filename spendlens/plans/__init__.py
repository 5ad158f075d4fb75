"""Runnable jobs: each reads the tables of a data folder and runs one indicator.

Every job takes ``(spark, tables_dir)`` plus optional parameters.  Omitted
parameters are derived from the data the way an analyst would pick them:
the reference year is the latest fiscal year minus one, the focus entity is
the one with the most declaration lines, and so on (see
:mod:`spendlens.plans.defaults`).
"""
