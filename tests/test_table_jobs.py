"""Outlier jobs over whole tables, against the fence rule written out in Python."""

import math
from collections import defaultdict

from tablescrub.functions.text import parse_numeric_text
from tablescrub.jobs import permits, service_calls


def _outside(values):
    """Positions outside the first fence that leaves at most 2% of the rows outside."""
    known = sorted(v for v in values if v is not None)
    if not known:
        return []
    q1, q3 = (known[math.ceil(p * len(known)) - 1] for p in (0.25, 0.75))
    for step in range(18):
        t = 1.5 + 0.5 * step
        found = [i for i, v in enumerate(values) if v is not None and not q1 - t * (q3 - q1) <= v <= q3 + t * (q3 - q1)]
        if len(found) * 50 <= len(values):
            break
    return found


def test_descriptor_lengths(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/call_descriptors.parquet").select("call_id", "descriptor").collect()
    lengths = [None if r.descriptor is None else len(r.descriptor) for r in rows]
    expected = {(rows[i].call_id, lengths[i]) for i in _outside(lengths)}
    got = service_calls.length_outliers_service_call_descriptor(spark, f"{data_root}/sf0.01").collect()
    assert {(r.call_id, r.desc_length) for r in got} == expected and len(got) == len(expected)


def test_initial_cost_by_borough(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/permit_filings.parquet")
    groups = defaultdict(list)
    for r in table.select("filing_id", "borough", parse_numeric_text(table.initial_cost).alias("cost")).collect():
        groups[r.borough].append(r)
    expected = {rows[i].filing_id for rows in groups.values() for i in _outside([r.cost for r in rows])}
    got = permits.grouped_fence_initial_cost_by_borough(spark, f"{data_root}/sf0.01").collect()
    assert {r.filing_id for r in got} == expected and len(got) == len(expected)
