"""Accent folding of running text against Unicode decomposition."""

from pyspark.sql import functions as F

from marketlens.functions.text import fold_name, plain_latin


def test_plain_latin_equals_decomposition(spark):
    texts = ["Não recomendo, PÉSSIMO!", "ação e coração", "e\u0301te\u0301", "naïve Ångström ß", "", None]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(plain_latin(F.col("t"))).collect()]
    assert found == [fold_name(t) for t in texts]
