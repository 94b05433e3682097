"""The catalogue of jobs and of the reference SQL written for some of them.

A job is a public function of a job module taking ``(spark, data_dir)`` and
returning a DataFrame. Reference SQL, where a job's result can be stated in SQL,
is the module constant named after the job in upper case with ``_SQL`` appended;
it runs in DuckDB over one view per table and is used to test the job.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

MODULES = ("energy", "energy_models", "permits", "service_calls", "rentals", "geo_jobs",
           "landing_jobs", "stream_jobs")
# Table readers and helpers that share the job signature but are not jobs.
NOT_JOBS = {"energy_reports", "permit_filings", "service_calls", "rental_comps", "dataset_tables"}


def _modules():
    return [importlib.import_module(f"tablescrub.jobs.{m}") for m in MODULES]


def jobs() -> dict[str, Callable]:
    """Every job by name."""
    out = {}
    for mod in _modules():
        for name, fn in vars(mod).items():
            if (name.startswith("_") or name in NOT_JOBS or not inspect.isfunction(fn)
                    or fn.__module__ != mod.__name__):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                out[name] = fn
    return dict(sorted(out.items()))


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of a job, by job name, where one was written."""
    names = jobs()
    out = {}
    for mod in _modules():
        for name in names:
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if isinstance(sql, str):
                out[name] = sql
    return out
