"""Approximate jobs stay within their stated error bounds."""

from pyspark.sql import functions as F

from camadas.functions.text import name_key
from camadas.plans import appointments, patients
from camadas.plans.appointments import current_appointments


def test_price_quantiles_rank_within_one_percent(spark, sf001):
    got = {r.procedure: r for r in appointments.appointment_price_quantiles(spark, sf001).collect()}
    cur = current_appointments(spark.read.parquet(f"{sf001}/bronze_agenda_medica.parquet"))
    prices = {}
    for r in cur.where("description IS NOT NULL AND price IS NOT NULL").select(
        name_key(F.col("description")).alias("p"), "price"
    ).collect():
        prices.setdefault(r.p, []).append(r.price)
    assert set(got) == set(prices)
    for proc, values in prices.items():
        values.sort()
        n = len(values)
        assert got[proc].n == n
        for q, v in ((0.5, got[proc].p50), (0.9, got[proc].p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_hitters(spark, odd):
    got = {r.doctor_key: r.est_rows for r in appointments.doctor_heavy_hitters(spark, odd).collect()}
    rows = spark.read.parquet(f"{odd}/bronze_agenda_medica.parquet")
    n = rows.count()
    exact = {r.k: r.c for r in rows.groupBy(name_key(F.col("nome_medico")).alias("k")).agg(F.count("*").alias("c")).collect()}
    for key, c in exact.items():
        if key is not None and c >= 0.05 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.045 * n
        assert abs(est - exact[key]) <= 0.005 * n


def test_distinct_approx_within_five_percent(spark, odd):
    r = patients.patients_distinct_approx(spark, odd).first()
    raw = spark.read.parquet(f"{odd}/bronze_cadastro_cliente.parquet")
    exact_ids = raw.select("id").distinct().count()
    assert abs(r.distinct_ids - exact_ids) <= 0.05 * exact_ids
