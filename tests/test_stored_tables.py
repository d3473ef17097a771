"""Tables that are kept between deliveries: reloads, interrupted loads, versions and exports."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import incremental, kpis, mart as mart_ops, summary
from ledgerflow.operators.lineage import join_path
from ledgerflow.operators.movements import MissingColumnError
from ledgerflow.plans import cash, mart
from ledgerflow.plans.context import Ledgers
from ledgerflow.sources import stored, write_csv
from tests.conftest import data_root
from tests.ledgers import expense, movement, receivable, sale, write_ledgers

FACT = ("fecha", "documento", "entidad", "entidad_id", "carga")


def facts(table):
    return sorted((str(r.fecha), r.documento, r.entidad, r.entidad_id, r.carga) for r in table.select(*FACT).collect())


def deliveries(spark):
    first = Ledgers(spark, write_ledgers(
        spark, ventas=[sale("F-1", "2025-01-05", cliente="Beta"), sale("F-2", "2025-02-03", cliente="Alfa"),
                       sale("F-2", "2025-02-03", cliente="Alfa")],
        gastos=[expense("G-1", "2025-02-10", proveedor=None)])).movements
    second = Ledgers(spark, write_ledgers(
        spark, ventas=[sale("F-2", "2025-02-03", cliente="Alfa"), sale("F-3", "2025-03-01", cliente="Aaron")])).movements
    return first, second


EXPECTED = [("2025-01-05", "F-1", "Beta", 2, 1), ("2025-02-03", "F-2", "Alfa", 1, 2), ("2025-03-01", "F-3", "Aaron", 4, 2)]


def test_delivery_replaces_its_months_and_ids_stay(spark, scratch_dir):
    first, second = deliveries(spark)
    loaded = facts(incremental.load_movements(spark, scratch_dir, first, 1))
    assert [row[2:4] for row in loaded] == [("Beta", 2), ("Alfa", 1), ("Alfa", 1), (None, 3)]
    for _ in range(2):
        assert facts(incremental.load_movements(spark, scratch_dir, second, 2)) == EXPECTED


def test_interrupted_load_is_invisible_and_can_be_repeated(spark, scratch_dir, monkeypatch):
    first, second = deliveries(spark)
    before = facts(incremental.load_movements(spark, scratch_dir, first, 1))
    publish = stored.publish_text

    def lost(spark, path, text):
        if "movimientos" in path:
            raise ConnectionError("the load ends here")
        publish(spark, path, text)

    monkeypatch.setattr(stored, "publish_text", lost)
    with pytest.raises(ConnectionError):
        incremental.load_movements(spark, scratch_dir, second, 2)
    assert facts(stored.StoredTable(spark, join_path(scratch_dir, "movimientos")).read()) == before
    monkeypatch.undo()
    assert facts(incremental.load_movements(spark, scratch_dir, second, 2)) == EXPECTED


def test_rows_without_a_date_are_refused(spark, scratch_dir):
    moves = deliveries(spark)[0].withColumn("fecha", F.lit(None).cast("date"))
    with pytest.raises(ValueError, match="without a date"):
        incremental.load_movements(spark, scratch_dir, moves, 1)


def test_second_of_two_loads_at_once_fails(spark, scratch_dir):
    path = join_path(scratch_dir, "list.json")
    stored.publish_text(spark, path, "first")
    with pytest.raises(RuntimeError, match="load again"):
        stored.publish_text(spark, path, "second")
    assert open(path).read() == "first" and not [name for name in os.listdir(scratch_dir) if name.endswith(".draft")]


def test_older_bank_row_that_arrives_later_wins_and_moves_its_month(spark, scratch_dir):
    def feed(*rows):
        return Ledgers(spark, write_ledgers(spark, banco=rows)).banco

    late = movement("B-1", "2025-03-02", "12.00", recibido=dt.datetime(2025, 3, 9))
    early = movement("B-1", "2025-02-27", "10.00", recibido=dt.datetime(2025, 3, 1))
    other = movement("B-2", "2025-03-05", "5.00", recibido=dt.datetime(2025, 3, 6))
    incremental.merge_bank_feed(spark, scratch_dir, feed(late, other))
    for again in ((early,), (late,), (early, late, late)):
        table = incremental.merge_bank_feed(spark, scratch_dir, feed(*again))
        got = {r.move_id: (str(r.fecha), r.monto, r.recibido.day, r.ultimo_recibido.day) for r in table.collect()}
        assert got == {"B-1": ("2025-02-27", D("10.00"), 1, 9), "B-2": ("2025-03-05", D("5.00"), 6, 6)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_cash_flow_from_the_stored_bank_table_equals_that_from_the_feed(spark, scratch_dir, name):
    data_dir = os.path.join(data_root(), name)
    banco = Ledgers(spark, data_dir).banco
    odd = F.crc32(F.col("recibido").cast("string")) % 2 == 1
    for delivery in (banco.where(odd), banco.where(~odd), banco.where(odd)):
        table = incremental.merge_bank_feed(spark, scratch_dir, delivery)
    assert table.count() == banco.select("move_id").distinct().count()
    assert sorted(map(str, kpis.net_cash_flow(table).collect())) == sorted(map(str, cash.net_cash_flow(spark, data_dir).collect()))


def ledgers_of(spark, sales):
    books = Ledgers(spark, write_ledgers(
        spark, ventas=[sale(f"F-{i}") for i in range(sales)], gastos=[expense()], banco=[movement()], cxc=[receivable()]))
    return books.ventas, books.gastos, books.banco, books.cxc


def test_expiry_keeps_the_newest_versions_and_their_readers(spark, scratch_dir):
    for sales in (1, 2, 3):
        mart_ops.build_mart(spark, *ledgers_of(spark, sales), scratch_dir)
    runs = mart_ops.versions(spark, scratch_dir)
    reader = mart_ops.read_mart_table(spark, scratch_dir, "fact_movimientos", runs[1])
    assert mart_ops.expire_versions(spark, scratch_dir, keep=2) == (runs[:1], [])
    assert mart_ops.expire_versions(spark, scratch_dir, keep=2) == ([], [])
    assert reader.count() == 3 and mart_ops.versions(spark, scratch_dir) == runs[1:]
    assert sorted(os.listdir(os.path.join(scratch_dir, mart_ops.VERSIONS))) == runs[1:]
    with pytest.raises(ValueError):
        mart_ops.expire_versions(spark, scratch_dir, keep=0)


def test_mart_derives_summary_and_calendar_from_one_row_per_day(spark, scratch_dir, monkeypatch):
    read, summarise = [], summary.monthly_summary
    monkeypatch.setattr(summary, "monthly_summary", lambda moves: read.append(moves.count()) or summarise(moves))
    books = Ledgers(spark, write_ledgers(
        spark, ventas=[sale(f"F-{i}", "2025-01-05") for i in range(5)] + [sale("F-9", "2025-02-01", monto="-113.00")],
        gastos=[expense("G-1", "2025-01-07", monto="50.00")] * 2, cxc=[receivable()]))
    built = mart_ops.build_mart(spark, books.ventas, books.gastos, books.banco, books.cxc, scratch_dir)
    controls = {r.tabla: (r.filas, r.total) for r in built.collect()}
    assert read == [3]
    assert controls["fact_movimientos"] == (8, D("778.00")) and controls["resumen_mensual"] == (2, D("578.00"))
    assert controls["banco_movimientos"] == (0, None) and controls["dim_fecha"] == (28, None)


def test_expiry_leaves_versions_of_other_applications(spark, scratch_dir, monkeypatch):
    for sales in (1, 2):
        mart_ops.build_mart(spark, *ledgers_of(spark, sales), scratch_dir)
    monkeypatch.setattr(mart_ops, "_WRITTEN", set())
    runs = mart_ops.versions(spark, scratch_dir)
    assert mart_ops.expire_versions(spark, scratch_dir, keep=1) == ([], runs[:1])
    assert mart_ops.versions(spark, scratch_dir) == runs


def csv_exports(spark, folder, **changed):
    for name, table in zip(("ventas", "gastos", "banco", "cxc"), ledgers_of(spark, 2)):
        write_csv(changed.get(name, lambda t: t)(table), os.path.join(folder, f"{name}.csv"))


def test_run_on_csv_files_takes_the_place_of_the_run_before(spark, scratch_dir):
    csv_exports(spark, scratch_dir, banco=lambda t: t.drop("recibido", "moneda"))
    out = os.path.join(scratch_dir, "out")
    runs = [mart.mart_from_csv_exports(spark, scratch_dir, out).collect() for _ in range(2)]
    got = {(r.tabla, r.moneda): (r.filas, r.total) for r in runs[1]}
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))
    assert got["fact_movimientos", "USD"] == (3, D("276.00")) and got["banco_movimientos", "CRC"] == (1, D("113.00"))
    assert {name for name, _ in got} == {name for name, _ in mart_ops.MART_TABLES}
    assert len(os.listdir(os.path.join(out, "csv"))) == 2  # the older export is left to whoever manages the storage


def test_run_on_compressed_csv_files_gives_the_same_rows(spark, scratch_dir):
    found = []
    for compression in ("none", "gzip"):
        folder = os.path.join(scratch_dir, compression)
        for name, table in zip(("ventas", "gastos", "banco", "cxc"), ledgers_of(spark, 2)):
            write_csv(table, os.path.join(folder, f"{name}.csv"), compression)
        found.append(sorted(map(str, mart.mart_from_csv_exports(spark, folder, os.path.join(folder, "out"), compression).collect())))
    assert found[0] == found[1]
    parts = [file for path in mart.current_export(spark, os.path.join(folder, "out", "csv")).values()
             for file in os.listdir(path) if file.startswith("part-")]
    assert len(parts) >= 7 and all(file.endswith(".csv.gz") for file in parts)


def test_missing_column_of_a_csv_file_is_named_before_any_write(spark, scratch_dir):
    csv_exports(spark, scratch_dir, gastos=lambda t: t.drop("fecha"))
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(MissingColumnError, match="gastos.*fecha"):
        mart.mart_from_csv_exports(spark, scratch_dir, out)
    assert not os.path.exists(out)
