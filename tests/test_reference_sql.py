"""Every job with a reference SQL constant returns the same rows as DuckDB."""

import importlib

import pytest

from reference import assert_same

MODULES = ["models", "warehouse", "employees", "appointments", "patients", "postings", "bookings", "people", "star_schema", "daily_build", "camadas.streaming.ingest"]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name if "." in name else f"camadas.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(mod, fn, getattr(mod, attr), id=f"{name}.{fn.__name__}"))
    return out


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("mod,fn,sql", PAIRS)
def test_matches_reference_sf001(spark, sf001, mod, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("mod,fn,sql", PAIRS)
def test_matches_reference_odd(spark, odd, mod, fn, sql):
    assert_same(fn(spark, odd), odd, sql)
