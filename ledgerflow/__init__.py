"""ledgerflow: small-business finance ledgers as Spark DataFrame jobs.

Four exported ledgers (sales ``ventas``, expenses ``gastos``, bank feed ``banco``
and receivables ``cxc``) plus three typed side tables (``pagos``, ``contratos``,
``factores``) are validated, shaped into a star schema and summarised into
profit, cash-flow, receivables and risk indicators.  Every operator is a
DataFrame-to-DataFrame function built from Spark built-ins, so the same code
runs on a laptop CSV export and on a cluster reading Parquet.

Sub-packages:

* ``functions``  column expressions: white-space stripping, strict parsing, ratios
* ``sources``    table readers and CSV scan / sink
* ``operators``  the ledger operators (movements, dimensions, aging, KPIs, ...)
* ``plans``      one job per report, taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming ingest of the bank feed
"""

__version__ = "0.1.0"
