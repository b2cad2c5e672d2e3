"""Spark jobs for an online shop's data: catalog ingest, search, orders, the
escrow lifecycle, accounts, integrity checks and sales reports.

Every job is a function of DataFrames (``marketlane.operators``) or of a folder
of Parquet tables (``marketlane.plans``); streaming variants live in
``marketlane.streaming``.
"""
