"""White space around text is stripped as Python does, and clean text skips the search for it."""

from pyspark.sql import functions as F

from ledgerflow.functions import WHITESPACE, strip_ws


def test_stripping_equals_that_of_python(spark):
    inner = ["", "a", "~", "!", "a b", "Ñandú", "año", "é", "\x7f", "\x00", "😀", "x y"]
    texts = [f"{left}{text}{right}" for text in inner for left in ["", *WHITESPACE] for right in ["", "\t", " 　", "\x85"]]
    texts += [f"{text}{right}" for text in inner for right in WHITESPACE]
    rows = spark.createDataFrame([(text,) for text in [*texts, None]], "texto string")
    for text, stripped in rows.select("texto", strip_ws("texto")).collect():
        assert stripped == (None if text is None else text.strip()), repr(text)


def test_text_between_visible_characters_is_not_searched(spark):
    plan = spark.range(1).select(strip_ws(F.col("id")).alias("t"))._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN" in plan and plan.index("CASE WHEN") < plan.lower().index("trim(")
