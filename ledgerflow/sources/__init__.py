"""Table readers and writers.

Ledgers are located by name inside a data folder, as Parquet by default or as
CSV exports.  CSV is always read as text and bound by header name, so column
order in the file does not matter and parsing stays in the operators.
"""

from ledgerflow.sources.tables import LEDGERS, read_table, read_ledgers
from ledgerflow.sources.csv import read_csv_text, write_csv

__all__ = ["LEDGERS", "read_table", "read_ledgers", "read_csv_text", "write_csv"]
