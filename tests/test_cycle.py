"""One replayed scheduler cycle: each stage sees what the previous one wrote."""

from pyspark.sql import functions as F

from shopfloor.operators import shipping as shp
from shopfloor.plans.cycle import run_order_cycle
from shopfloor.plans.orders import acceptance_run
from shopfloor.sources.tables import Store


def test_cycle_stages(spark, small_dir, scratch):
    s = Store(spark, small_dir)
    events = run_order_cycle(spark, s.order_docs, s.status_history, s.shipments, s.api_calls, scratch)
    rows = events.collect()
    by_stage = {}
    for r in rows:
        by_stage.setdefault(r["stage"], []).append(r)
    want_acc = {(r["order_id"], r["outcome"]) for r in acceptance_run(
        s.order_docs, s.status_history, s.api_calls).filter("outcome is not null").collect()}
    assert {(r["order_id"], r["status"]) for r in by_stage.get("acceptance", [])} == want_acc
    ids = [r["history_id"] for r in rows]
    assert len(ids) == len(set(ids))
    top = s.status_history.agg(F.max("history_id")).collect()[0][0]
    assert min(ids) > top
    # orders accepted in this cycle can be labelled in the same cycle
    accepted_now = {o for o, st in want_acc if st == "accepted"}
    labelled = {r["order_id"] for r in by_stage.get("labelling", [])}
    creatable = {r["order_id"] for r in shp.decide_labels(s.api_calls, s.order_docs, False).collect()}
    shipped_before = {r["order_id"] for r in s.shipments.select("order_id").collect()}
    assert (accepted_now & creatable) - shipped_before <= labelled
    assert all(r["status"] in ("label_created", "shipping_failed") for r in by_stage.get("labelling", []))
    assert all(r["status"] in ("shipped", "tracking_failed") for r in by_stage.get("tracking", []))
