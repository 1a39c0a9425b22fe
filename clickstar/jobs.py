"""Catalogue of the batch and streaming jobs by name, for the command line."""

from __future__ import annotations

from clickstar.plans import approx, audits, daily, journeys, load, reports, sessions, star_schema, upkeep
from clickstar.streaming import archive, feeds, relay, revisions, taps
from clickstar.streaming import load as stream_load
from clickstar.streaming import sessions as stream_sessions

MODULES = [load, star_schema, upkeep, daily, audits, reports, sessions, journeys, approx, taps, relay, archive, stream_load, feeds, stream_sessions, revisions]


def catalogue() -> dict:
    """Every public job: a function whose first parameters are (spark, folder)."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "folder"]:
                out[name] = fn
    return out
