"""Structured Streaming ingest of the bank feed.

``bank_feed`` keeps a deduplicated movements table current as feed files land
(one row per ``move_id`` from its earliest delivery) and a monthly cash-flow
table that late rows update.  Both are exactly-once through their checkpoints,
so a stopped and restarted query neither loses nor repeats movements.
"""

from ledgerflow.streaming.bank_feed import (
    FEED_SCHEMA,
    feed_stream,
    first_deliveries,
    start_dedup_ingest,
    start_monthly_cash_flow,
    read_monthly_cash_flow,
    run_dedup_ingest,
    run_monthly_cash_flow,
)

__all__ = [
    "FEED_SCHEMA",
    "feed_stream",
    "first_deliveries",
    "start_dedup_ingest",
    "start_monthly_cash_flow",
    "read_monthly_cash_flow",
    "run_dedup_ingest",
    "run_monthly_cash_flow",
]
