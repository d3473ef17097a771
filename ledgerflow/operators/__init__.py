"""Ledger operators: DataFrame-to-DataFrame functions made of Spark built-ins."""
