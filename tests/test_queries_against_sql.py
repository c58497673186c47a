"""Every query that has reference SQL returns exactly the rows DuckDB returns for that SQL."""

import importlib

import pytest

from compare import assert_same_rows, data_dir, duck

MODULES = ("analytics", "columns", "joins", "reading", "rules", "writes")

#: Queries driven by control rows: the odd copy of the control tables configures them differently
#: (the OG snapshot row there has no partition filter), so the fixed SQL does not describe them.
CONFIG_DRIVEN = {"reading.read_dataset", "rules.rule_stage"}


def pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"rulepipe.queries.{m}")
        for name in sorted(n for n in dir(mod) if n.endswith("_SQL")):
            base = name[:-4].lower()
            fn = getattr(mod, base + "_query", None) or getattr(mod, base, None)
            if callable(fn):
                out.append(pytest.param(fn, getattr(mod, name), id=f"{m}.{base}"))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", pairs())
def test_query_matches_reference_sql(spark, scale, query, sql, request):
    if scale == "odd" and any(k in request.node.name for k in CONFIG_DRIVEN):
        pytest.skip("configured by control rows that differ in the odd tables")
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), duck(folder), sql)
