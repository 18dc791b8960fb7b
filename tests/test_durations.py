"""Mean durations of very large groups."""

from decimal import Decimal

from marketlens.functions.numeric import mean_duration


def test_ten_billion_rows_do_not_overflow(spark):
    day = 86_400_000_000
    rows = spark.createDataFrame([(Decimal(25 * 10**9 * day), 10**10)], "total decimal(38,0), n bigint")
    assert rows.select(mean_duration("total", "n", day)).first()[0] == Decimal("2.5")
