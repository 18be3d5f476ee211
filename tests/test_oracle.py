"""Every job that has reference SQL is compared with DuckDB running that SQL over the same tables.

The SQL constants sit beside the jobs (``NAME_SQL`` next to ``name``); this test finds all of them, runs both
sides on the small scale and on the table copy with nulls, repeated rows and repeated keys.
"""

import importlib
import os
import pkgutil

import pytest

import sitepulse.plans as plans
from compare import assert_same, data_root, duckdb_query

# Absolute tolerance per job where a result is rounded from floats (none needed so far).
TOLERANCE: dict[str, float] = {}


def _pairs():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"sitepulse.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, name, None)):
                    out.append((info.name, name))
    return sorted(out)


PAIRS = _pairs()
SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_root(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("module,name", PAIRS, ids=[f"{m}.{n}" for m, n in PAIRS])
def test_matches_reference_sql(spark, module, name, scale):
    mod = importlib.import_module(f"sitepulse.plans.{module}")
    root = data_root(scale)
    expected = duckdb_query(root, getattr(mod, name.upper() + "_SQL"))
    actual = getattr(mod, name)(spark, root)
    assert_same(actual, expected, abs_=TOLERANCE.get(name, 1e-9))
