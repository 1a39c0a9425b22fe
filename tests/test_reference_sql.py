"""Every job that has a reference query returns the same rows as DuckDB running
it over the same tables."""

import importlib

import pytest

from tests.compare import assert_same

MODULES = [
    "clickstar.plans.load",
    "clickstar.plans.upkeep",
    "clickstar.plans.daily",
    "clickstar.plans.journeys",
    "clickstar.plans.audits",
    "clickstar.plans.reports",
    "clickstar.plans.sessions",
    "clickstar.streaming.feeds",
    "clickstar.streaming.relay",
    "clickstar.streaming.taps",
    "clickstar.streaming.sessions",
    "clickstar.streaming.archive",
    "clickstar.streaming.revisions",
]


def _cases():
    out = []
    for name in MODULES:
        module = importlib.import_module(name)
        for const in sorted(n for n in dir(module) if n.isupper() and n.endswith("_SQL")):
            out.append((name, const[: -len("_SQL")].lower(), const))
    return out


CASES = _cases()


@pytest.mark.parametrize("module,job,const", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, small, module, job, const):
    m = importlib.import_module(module)
    assert_same(getattr(m, job)(spark, small), small, getattr(m, const))


@pytest.mark.parametrize("module,job,const", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_on_odd_tables(spark, odd, module, job, const):
    """The same over the small tables with NULLs, repeated rows and keys, and a
    topic file out of offset order."""
    m = importlib.import_module(module)
    assert_same(getattr(m, job)(spark, odd), odd, getattr(m, const))
