"""Pairs of (job, reference SQL) found beside the jobs in the library."""

from __future__ import annotations

import importlib

MODULES = (
    "lobbylens.plans.boards",
    "lobbylens.plans.reports",
    "lobbylens.plans.discovery",
    "lobbylens.plans.fetch",
    "lobbylens.plans.audits",
    "lobbylens.plans.catalog",
    "lobbylens.plans.lake",
    "lobbylens.plans.facts",
    "lobbylens.plans.meta",
    "lobbylens.streaming.ingest",
    "lobbylens.streaming.reports",
    "lobbylens.streaming.history",
)


def reference_pairs():
    """(name, job function, SQL text) for every ``NAME_SQL`` constant with a job ``name``."""
    pairs = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[:-4].lower()
            fn = getattr(mod, name, None)
            sql = getattr(mod, attr)
            if callable(fn) and isinstance(sql, str):
                pairs.append((name, fn, sql))
    return pairs
