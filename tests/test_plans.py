"""Physical plans: pruned scans, partial aggregation, early top-k limits, no Python evaluation."""

import contextlib
import io
import re
import os

import pytest

from ledgerflow.plans import billing, cash, quality, receivables, reports, star
from tests.conftest import data_root

BATCH_MODULES = (star, receivables, quality, billing, cash, reports)
# These fit a model before there is a plan to look at.
TRAINING = ("expense_category_classifier", "expense_classifier_accuracy")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def jobs():
    for module in BATCH_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_") \
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir"):
                yield name, fn


def data_dir():
    return os.path.join(data_root(), "sf0.001")


def test_monthly_summary_prunes_columns_and_aggregates_partially(spark):
    text = plan(star.monthly_summary(spark, data_dir()))
    assert "ReadSchema: struct<fecha:string,monto:string>" in text
    assert "partial_sum" in text
    assert len(re.findall(r"Exchange \(\d+\)", text)) <= 3


@pytest.mark.parametrize("name", ["top_suppliers_by_spend", "top_customers_by_income"])
def test_top_k_is_limited_before_the_shuffle(spark, name):
    text = plan(getattr(reports, name)(spark, data_dir()))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name, scans", [("executive_kpi_panel", 3), ("mom_change", 2), ("risk_score", 2), ("burn_rate", 1),
                                         ("top_customer_concentration", 1)])
def test_each_ledger_is_read_once(spark, name, scans):
    text = plan(getattr(receivables if name.startswith("top") else cash, name)(spark, data_dir()))
    assert len(re.findall(r"^Location: ", text, re.M)) == scans


def test_bank_reconciliation_sums_both_sides_without_a_join(spark):
    text = plan(billing.bank_reconciliation(spark, data_dir()))
    assert "Join" not in text


def test_repeated_rows_are_found_by_a_binary_hash(spark):
    text = plan(billing.expense_payment_postings(spark, data_dir()))
    assert re.search(r"unhex\(sha2\(.*AS _fila", text)


def test_small_dimensions_are_broadcast(spark):
    text = plan(star.fact_movements(spark, data_dir()))
    assert text.count("BroadcastHashJoin") >= 2


def test_batch_jobs_run_without_python_evaluation(spark):
    checked = 0
    for name, fn in jobs():
        if name in TRAINING:
            continue
        text = plan(fn(spark, data_dir()))
        assert not any(node in text for node in PYTHON_NODES), name
        checked += 1
    assert checked >= 45


def test_no_job_pairs_rows_without_keys(spark):
    for name, fn in jobs():
        if name in TRAINING:
            continue
        text = plan(fn(spark, data_dir()))
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text, name
