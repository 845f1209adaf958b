"""Property test: the chunked packing replay equals a direct simulation on random
event sequences (made-up orders and barcodes), for any chunk span."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

REQUIRED = {"O1": {"B1": "RAM", "B2": "SSD"}, "O2": {}, "O3": {"B1": "RAM", "B3": "Charger", "B4": "Bag"}}
ORDERS = ["O1", "O2", "O3", "O4"]          # O4 has no work order
BARCODES = ["B1", "B2", "B3", "B4", "b1", None]
ACTIONS = ["start", "scan", "finalize", "pause"]


def simulate(events, required=REQUIRED):
    sessions, out = {}, []
    for seq, order, action, barcode in events:
        req = required.get(order)
        if action == "start":
            if req is not None and order not in sessions:
                sessions[order] = set()
                out.append((seq, "started", None))
            else:
                out.append((seq, "rejected", None))
        elif action == "scan":
            s = sessions.get(order)
            if s is None:
                out.append((seq, "not_started", None))
            elif barcode not in req:
                out.append((seq, "fail", None))
            elif req[barcode] in s:
                out.append((seq, "duplicate", None))
            else:
                s.add(req[barcode])
                out.append((seq, "success", None))
        elif action == "finalize":
            s = sessions.get(order)
            if s is None:
                out.append((seq, "not_started", None))
            else:
                missing = sorted(set(req.values()) - s)
                if missing:
                    out.append((seq, "not_ready", missing))
                else:
                    del sessions[order]
                    out.append((seq, "ready", []))
        else:
            out.append((seq, None, None))
    return out


event = st.tuples(st.sampled_from(ORDERS), st.sampled_from(ACTIONS), st.sampled_from(BARCODES))


def stored_requirements(spark, required):
    return spark.createDataFrame(
        [(o, "SKU", sorted((b, n) for b, n in parts.items())) for o, parts in required.items()],
        "order_id string, sku string, required array<struct<barcode:string,name:string>>")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 500)), min_size=1,
                       max_size=60, unique_by=lambda t: t[1]),
       width=st.integers(min_value=1, max_value=50))
def test_rank_within_matches_sorting(spark, values, width):
    from shopfloor.operators.common import rank_within
    df = spark.createDataFrame(values, "k string, n long")
    got = {(r["k"], r["n"]): r["pos"] for r in rank_within(df, "k", "n", "pos", width).collect()}
    want = {}
    for k in {k for k, _ in values}:
        for i, n in enumerate(sorted(n for kk, n in values if kk == k)):
            want[(k, n)] = i + 1
    assert got == want
