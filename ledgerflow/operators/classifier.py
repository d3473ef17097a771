"""Expense category classifier: fill in missing expense categories.

A multinomial logistic regression (Spark MLlib) learns the stripped
``categoria`` of labelled expenses from which words occur in ``concepto`` and
in the supplier name, plus currency and payment method as tokens.  Whole
descriptions are tokenised; long free-text notes would swamp a naive Bayes
likelihood, while the regression learns to weigh the category words.
Training runs L-BFGS over distributed gradient aggregates of a hashed
feature space of fixed size, on every labelled expense; equal ones count as one
row with a weight.  Prediction is a map over the rows.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import strip_ws
from ledgerflow.operators.lineage import pin_round

log = logging.getLogger(__name__)

# Hashed vocabulary size and optimiser settings of the regression.
NUM_FEATURES = 1 << 16
MAX_ITERATIONS = 30
REGULARISATION = 0.001
HOLDOUT_MODULUS = 5


def _features_text() -> Column:
    def tagged(prefix: str, col: str) -> Column:
        return F.concat(F.lit(prefix), F.regexp_replace(F.coalesce(strip_ws(col), F.lit("")), r"\s+", "_"))

    return F.lower(F.concat_ws(
        " ",
        F.coalesce(F.col("concepto"), F.lit("")),
        F.coalesce(F.col("proveedor"), F.lit("")),
        tagged("prov=", "proveedor"),
        tagged("mon=", "moneda"),
        tagged("pago=", "metodo_pago"),
    ))


def prepare(gastos: DataFrame, *kept: str) -> DataFrame:
    """Expenses with the model's input text, the stripped label (null when unlabelled) and the ``kept`` columns."""
    return gastos.select(
        "expense_id",
        _features_text().alias("texto"),
        strip_ws("categoria").alias("etiqueta"),
        *kept,
    )


def examples(labelled: DataFrame, number: str = "count(1)") -> DataFrame:
    """The distinct pairs of text and label, stored, with the ``number`` of expenses that have each (``veces``)."""
    return pin_round(labelled.groupBy("texto", "etiqueta").agg(F.expr(number).cast("double").alias("veces")))


def fit(train: DataFrame) -> PipelineModel:
    """Fit tokenizer, hashing, label index and the regression on all ``examples``, weighted by their number."""
    indexer = StringIndexer(inputCol="etiqueta", outputCol="label", handleInvalid="error")
    tokenizer = RegexTokenizer(inputCol="texto", outputCol="palabras", pattern=r"[\s\p{Punct}]+")
    hashing = HashingTF(inputCol="palabras", outputCol="features", numFeatures=NUM_FEATURES, binary=True)
    regression = LogisticRegression(family="multinomial", maxIter=MAX_ITERATIONS, regParam=REGULARISATION, weightCol="veces")
    return Pipeline(stages=[indexer, tokenizer, hashing, regression]).fit(train)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted category for each row, as one of the training labels.

    The regression's own ``transform`` may walk through every coefficient for each row.
    Here a row adds up those of its own words only, so its cost does not grow with the vocabulary.
    """
    indexer, tokenizer, hashing, regression = model.stages
    labels = np.array(indexer.labels, dtype=object)
    weights, intercepts = regression.coefficientMatrix.toArray(), regression.interceptVector.toArray()

    @F.arrow_udf("string")
    def category(words: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        used, filled = words.flatten().to_numpy(), sizes > 0
        starts = (np.cumsum(sizes) - sizes)[filled]
        scores = np.repeat(intercepts[:, None], len(sizes), axis=1)
        if len(starts):
            for score, weight in zip(scores, weights):
                score[filled] += np.add.reduceat(weight[used], starts)
        return pa.array(labels[scores.argmax(axis=0)], pa.string())

    hashed = hashing.transform(tokenizer.transform(rows))
    return hashed.withColumn("categoria_predicha", category(F.unwrap_udt("features")["indices"])).drop("palabras", "features")


def expense_number(expense_id: Column) -> Column:
    digits = F.regexp_extract(expense_id, r"([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("decimal(38,0)"))


def counted_expenses(gastos: DataFrame, modulus: int = HOLDOUT_MODULUS) -> DataFrame:
    """The distinct inputs of the model, stored, with the number of expenses that have each (``veces``).

    One pass over the expenses serves both models and the prediction.  Equal ones are
    counted before their text is built.  ``apartado`` marks labelled expenses whose id
    number is divisible by ``modulus``; only those without category keep their ``expense_id``.
    """
    unlabelled = F.col("categoria").isNull()
    held = ~unlabelled & F.coalesce(expense_number(F.col("expense_id")) % modulus == 0, F.lit(False))
    counted = gastos.groupBy(
        "concepto", "proveedor", "moneda", "metodo_pago", "categoria",
        F.when(unlabelled, F.col("expense_id")).alias("expense_id"), held.alias("apartado"),
    ).agg(F.count(F.lit(1)).alias("veces"))
    return pin_round(prepare(counted, "apartado", "veces"))


def fill_missing_categories(gastos: DataFrame) -> DataFrame:
    """One row per expense without category: ``expense_id`` and ``categoria_predicha``.

    The accuracy of a model that was fitted without the held-out expenses is logged.
    """
    counted = counted_expenses(gastos)
    measured = accuracy(counted).first()
    log.info("accuracy on %d held-out expenses: %s", measured["prueba"], measured["exactitud"])
    model = fit(examples(counted.filter(F.col("etiqueta").isNotNull()), "sum(veces)"))
    missing = counted.filter(F.col("etiqueta").isNull()).select("expense_id", "texto", "veces")
    return predict(model, missing).select(
        "expense_id", "categoria_predicha", F.explode(F.sequence(F.lit(1), "veces"))).drop("col")


def holdout_accuracy(gastos: DataFrame, modulus: int = HOLDOUT_MODULUS) -> DataFrame:
    """Train on labelled rows whose id number is not divisible by ``modulus``; score the rest.

    One row: entrenamiento, prueba, aciertos and exactitud (fraction correct).
    """
    return accuracy(counted_expenses(gastos, modulus))


def accuracy(counted: DataFrame) -> DataFrame:
    """``holdout_accuracy`` of ``counted_expenses``."""
    data = counted.filter(F.col("etiqueta").isNotNull())
    train = examples(data.filter(~F.col("apartado")), "sum(veces)")
    scored = predict(fit(train), data.filter("apartado").select("texto", "veces", F.col("etiqueta").alias("verdad")))
    right = F.when(F.col("categoria_predicha") == F.col("verdad"), F.col("veces"))
    result = scored.agg(
        F.coalesce(F.sum("veces"), F.lit(0)).alias("prueba"),
        F.coalesce(F.sum(right), F.lit(0)).alias("aciertos"))
    return result.select(
        F.lit(int(train.agg(F.sum("veces")).first()[0])).alias("entrenamiento"), "prueba", "aciertos",
        (F.col("aciertos") / F.col("prueba")).alias("exactitud"))
