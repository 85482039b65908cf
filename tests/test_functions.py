import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kinderlens.functions import bucket, dated_name, net_of_vat, platform_label, previous_month_start


def test_net_of_vat_is_exact_and_half_up(spark):
    df = spark.createDataFrame([(Decimal("1100.00"),), (Decimal("1000.00"),), (Decimal("0.05"),), (None,)],
                               "amount decimal(18,2)")
    got = [r[0] for r in df.select(net_of_vat("amount").alias("n")).collect()]
    # 0.05 / 1.1 = 0.0454545... rounds half up to 0.0455
    assert got == [Decimal("1000.0000"), Decimal("909.0909"), Decimal("0.0455"), None]
    assert df.select(net_of_vat("amount").alias("n")).schema["n"].dataType.simpleString() == "decimal(22,4)"


def test_previous_month_start(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 1, 15)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(previous_month_start(F.col("d"))).collect()]
    assert got == [dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2023, 12, 1)]


def test_dated_name_is_zero_padded(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),)], "d date")
    assert df.select(dated_name("center_count", F.col("d"))).first()[0] == "center_count-2024.03.05"


def test_labels_treat_null_as_foreign_and_android(spark):
    df = spark.createDataFrame(
        [("nursery", "KR", "apns"), ("nursery", None, None), (None, "KR", "web"), ("academy", "kr", "APNS")],
        "kind string, country string, push string")
    got = [tuple(r) for r in df.select(bucket("kind", "country"), platform_label("push")).collect()]
    assert got == [("nursery", "ios"), ("not_kr", "android"), (None, "android"), ("not_kr", "android")]
