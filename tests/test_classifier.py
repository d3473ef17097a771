"""The expense classifier: what it is trained on, and how it scores."""

from pyspark.sql import functions as F

from ledgerflow.operators import classifier

# expenses made up for the test
EXPENSES = [(f"G-{i}", concept, supplier, "1.00", "CRC", "Tarjeta", category)
            for i, (concept, supplier, category) in enumerate(
                [("Pago luz", "Norte", "Servicios"), ("Pago papel", "Sur", "Suministros"), ("Pago renta", None, "Alquiler")] * 20
                + [("luz y agua", "Norte", None), (None, None, None), ("papel renta papel", "Este", None)])]
COLUMNS = "expense_id string, concepto string, proveedor string, monto string, moneda string, metodo_pago string, categoria string"


def test_every_labelled_expense_counts_and_scores_are_those_of_the_regression(spark):
    data = classifier.prepare(spark.createDataFrame(EXPENSES, COLUMNS))
    train = classifier.examples(data.where("etiqueta is not null"))
    assert sorted(row.veces for row in train.collect()) == [20.0, 20.0, 20.0]
    model = classifier.fit(train)
    found = {row.expense_id: row.categoria_predicha for row in classifier.predict(model, data).collect()}
    labels = model.stages[0].labels
    own = model.transform(data.withColumn("etiqueta", F.lit(labels[0]))).select("expense_id", "prediction").collect()
    assert len(found) == 63 and found == {row.expense_id: labels[int(row.prediction)] for row in own}


def test_one_pass_counts_repeats_and_keeps_ids_only_without_category(spark):
    expenses = spark.createDataFrame(EXPENSES + EXPENSES[-3:-2], COLUMNS)
    counted = classifier.counted_expenses(expenses)
    assert counted.count() == 9 and counted.agg(F.sum("veces")).first()[0] == 64
    assert {r.expense_id for r in counted.where("expense_id is not null").collect()} == {"G-60", "G-61", "G-62"}
    filled = [r.expense_id for r in classifier.fill_missing_categories(expenses).collect()]
    assert sorted(filled) == ["G-60", "G-60", "G-61", "G-62"]
    assert classifier.holdout_accuracy(expenses).first().asDict() == {
        "entrenamiento": 48, "prueba": 12, "aciertos": 12, "exactitud": 1.0}
