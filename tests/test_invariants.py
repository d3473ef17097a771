"""Invariants, tolerances and round trips for jobs whose output has no single exact statement."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import month_key, parse_iso_date, parse_money, strip_ws
from ledgerflow.operators.numbering import number_rows
from ledgerflow.plans import billing, mart, reports, star
from tests.conftest import data_root

SF = "sf0.001"


def folder(name=SF):
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_numbering_is_dense_and_independent_of_partitioning(spark, partitions):
    names = spark.createDataFrame([(f"n{i % 97:03d}",) for i in range(500)] + [(None,)], "k string")
    distinct = names.distinct().repartition(partitions)
    ids = number_rows(distinct, [F.col("k").asc_nulls_last()], "id").orderBy("id").collect()
    assert [r["id"] for r in ids] == list(range(1, 99))
    keys = [r["k"] for r in ids]
    assert keys[:-1] == sorted(keys[:-1]) and keys[-1] is None


def test_fact_rows_equal_sales_plus_expenses_and_ids_are_dense(spark):
    d = folder("odd")
    fact = star.fact_movements(spark, d)
    ventas = spark.read.parquet(os.path.join(d, "ventas.parquet")).count()
    gastos = spark.read.parquet(os.path.join(d, "gastos.parquet")).count()
    assert fact.count() == ventas + gastos
    assert fact.filter("categoria_id is null or entidad_id is null").count() == 0
    ents = star.entity_dimension(spark, d).agg(F.min("entidad_id"), F.max("entidad_id"), F.count("*")).first()
    assert (ents[0], ents[1]) == (1, ents[2])


def test_calendar_has_no_gaps(spark):
    cal = star.date_dimension(spark, folder())
    stats = cal.agg(F.min("fecha"), F.max("fecha"), F.count("*"), F.countDistinct("fecha")).first()
    assert stats[2] == stats[3] == (stats[1] - stats[0]).days + 1


def test_every_paid_invoice_posts_one_deposit_and_ids_are_gapless(spark):
    d = folder("odd")
    ledger = billing.bank_ledger_build(spark, d)
    numbers = sorted(int(r[0][2:]) for r in ledger.select("move_id").collect())
    assert numbers == list(range(9000, 9000 + len(numbers)))
    deposits = billing.deposit_postings(spark, d).count()
    assert ledger.filter(F.col("descripcion").startswith("Depósito ")).count() == deposits


def _exact_distinct(d):
    sql = f"""
    WITH ws AS (SELECT {' || '.join(f'chr({ord(c)})' for c in map(chr, range(0x3001)) if c.isspace())} AS c)
    SELECT m, origen, count(*) AS n, count(DISTINCT e) AS k FROM (
        SELECT strftime(try_strptime(trim(fecha, ws.c), '%Y-%m-%d'), '%Y-%m') AS m, 'Ventas' AS origen,
               trim(cliente, ws.c) AS e FROM read_parquet('{d}/ventas.parquet'), ws
        UNION ALL
        SELECT strftime(try_strptime(trim(fecha, ws.c), '%Y-%m-%d'), '%Y-%m'), 'Gastos', trim(proveedor, ws.c)
        FROM read_parquet('{d}/gastos.parquet'), ws) GROUP BY 1, 2"""
    return {(r[0], r[1]): (r[2], r[3]) for r in duckdb.sql(sql).fetchall()}


@pytest.mark.parametrize("name", [SF, "sf0.01", "odd"])
def test_approximate_distinct_counterparties_within_five_percent(spark, name):
    d = folder(name)
    exact = _exact_distinct(d)
    got = reports.approx_active_counterparties_monthly(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[(r["anio_mes"], r["origen"])]
        assert r["movimientos"] == n
        assert abs(r["contrapartes"] - k) <= 0.05 * k


@pytest.mark.parametrize("name", [SF, "odd"])
def test_quantiles_are_group_values_of_the_right_rank(spark, name):
    d = folder(name)
    got = reports.invoice_amount_quantiles(spark, d).collect()
    ventas = spark.read.parquet(os.path.join(d, "ventas.parquet"))
    values = {}
    for r in ventas.select(month_key(parse_iso_date("fecha")).alias("m"), strip_ws("moneda").alias("c"),
                           parse_money("monto").alias("v")).collect():
        values.setdefault((r["m"], r["c"]), []).append(r["v"])
    for r in got:
        vals = sorted(v for v in values[(r["anio_mes"], r["moneda"])] if v is not None)
        n = r["facturas"]
        assert n == len(values[(r["anio_mes"], r["moneda"])])
        tol = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol, (r, col)


def test_classifier_holdout_accuracy_and_labels(spark):
    d = folder("sf0.01")
    acc = reports.expense_classifier_accuracy(spark, d).first()
    assert acc["exactitud"] >= 0.9
    labels = {r[0] for r in spark.read.parquet(os.path.join(d, "gastos.parquet")).select(
        strip_ws("categoria")).distinct().collect() if r[0]}
    preds = reports.expense_category_classifier(spark, d)
    missing = spark.read.parquet(os.path.join(d, "gastos.parquet")).filter("categoria is null").count()
    assert preds.count() == missing
    assert {r[0] for r in preds.select("categoria_predicha").distinct().collect()} <= labels


def test_csv_export_round_trip(spark, scratch_dir):
    d = folder("odd")
    target = os.path.join(scratch_dir, "export")
    back = mart.export_mart_csv(spark, d, target)
    fact = star.fact_movements(spark, d)
    assert back.columns == fact.columns
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in fact.columns]
    as_text = fact.select(
        *[F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit("")).alias(c) if c == "fecha" else t
          for c, t in zip(fact.columns, text)])
    back_text = back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in back.columns])
    assert as_text.exceptAll(back_text).count() == 0 and back_text.exceptAll(as_text).count() == 0
    # a second export lands in its own folder and reads back only its own rows
    assert mart.export_mart_csv(spark, d, target).count() == fact.count()
    assert len([p for p in os.listdir(target) if p.startswith("export=")]) == 2


def test_mart_rerun_publishes_a_complete_new_version(spark, scratch_dir):
    from ledgerflow.operators import mart as mart_ops
    d = folder()
    target = os.path.join(scratch_dir, "mart")
    first = {r["tabla"]: r["filas"] for r in mart.build_ledger_mart(spark, d, target).collect()}
    v1 = mart_ops.current_version(spark, target)
    mart.build_ledger_mart(spark, d, target)
    v2 = mart_ops.current_version(spark, target)
    assert v2 > v1
    assert mart_ops.read_mart_table(spark, target, "fact_movimientos").count() == first["fact_movimientos"]


def test_shared_folder_resolution():
    from ledgerflow.operators.lineage import resolve_base
    assert resolve_base("hdfs:///shared", "yarn", "app-1") == "hdfs:///shared"
    local = resolve_base(None, "local[4]", "app-2")
    assert os.path.isdir(local) and resolve_base(None, "local[4]", "app-2") == local
    with pytest.raises(RuntimeError):
        resolve_base(None, "yarn", "app-3")
