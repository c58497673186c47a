import datetime as dt
import decimal

from pyspark.sql import functions as F

from rulepipe.functions import risk


def test_exposure_at_default_is_exact_decimal(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("10.0001"), decimal.Decimal("0.0001")), (None, decimal.Decimal("3.0000")), (None, None)],
        "exposure_amount decimal(19,4), undrawn_amount decimal(19,4)",
    )
    out = df.select(risk.exposure_at_default().alias("ead"))
    assert out.schema["ead"].dataType.simpleString() == "decimal(22,5)"
    assert [r.ead for r in out.collect()] == [decimal.Decimal("10.00015"), decimal.Decimal("1.50000"), decimal.Decimal("0.00000")]


def test_pd_validity_and_stress_caps(spark):
    df = spark.createDataFrame([(0.5, 0.3, 3.0, 0.9), (-1.0, None, 2.0, None), (45.0, 0.2, None, 0.1)],
                               "pd double, lgd double, mult double, addon double")
    rows = df.select(
        risk.valid_pd().alias("v"), risk.stressed_pd(F.col("mult")).alias("spd"), risk.stressed_lgd(F.col("addon")).alias("slgd")
    ).collect()
    assert [tuple(r) for r in rows] == [(0.5, 1.0, 1.0), (None, None, 0.45), (None, None, 0.30000000000000004)]


def test_model_codes_and_flags(spark):
    df = spark.createDataFrame([(" power ", "y"), ("OG", "N"), (None, None)], "stress_test_model string, is_active string")
    rows = df.select(risk.model_code().alias("m"), risk.is_active().alias("a")).collect()
    assert [tuple(r) for r in rows] == [("POWER", True), ("OG", False), (None, None)]


def test_version_instants(spark):
    df = spark.createDataFrame([("20250131221405118204",), ("2025013",), ("20251399000000000000",), (None,)], "version_key string")
    got = [r.t for r in df.select(F.unix_micros(risk.version_instant()).alias("t")).collect()]
    expected = int((dt.datetime(2025, 1, 31, 22, 14, 5, 118204, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)
    assert got == [expected, None, None, None]
