"""Write steps of the jobs: documents, history appends, quarantine, snapshots, manifests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shopfloor.operators import logs
from shopfloor.operators import orders as ops
from shopfloor.operators import shipping as shp
from shopfloor.plans import accounting, orders, shipping
from shopfloor.sources.tables import Store

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_ledger_report_documents(spark, small_dir, scratch):
    ledger = Store(spark, small_dir).ledger
    out = os.path.join(scratch, "report")
    report = accounting.write_ledger_report(ledger, out)
    accounting.write_ledger_report(ledger, out)  # replaces the previous output
    docs = spark.read.json(out)
    assert docs.count() == report.count()
    row = docs.orderBy("order_id").first()
    nos = [t["row_no"] for t in row["transactions"]]
    assert nos == sorted(nos)
    counts = {r["order_id"]: r["row_count"] for r in report.collect()}
    assert len(row["transactions"]) == counts[row["order_id"]]


def test_acceptance_is_recorded_once(spark, small_dir, scratch):
    s = Store(spark, small_dir)
    hist_path = os.path.join(scratch, "status_history")
    s.status_history.write.parquet(hist_path)
    fail_path = os.path.join(scratch, "process_failures")
    result = orders.acceptance_run(s.order_docs, spark.read.parquet(hist_path), s.api_calls).cache()
    decided = result.filter("outcome is not null").count()
    before = spark.read.parquet(hist_path).count()
    orders.record_acceptance(result, spark.read.parquet(hist_path), hist_path, fail_path)
    after = spark.read.parquet(hist_path).count()
    assert after - before == decided
    failed = result.filter("outcome = 'acceptance_failed'").count()
    assert spark.read.parquet(fail_path).count() == failed
    history = spark.read.parquet(hist_path)
    again = orders.acceptance_run(s.order_docs, history, s.api_calls)
    orders.record_acceptance(again, history, hist_path, fail_path)
    assert spark.read.parquet(hist_path).count() == after
    ids = spark.read.parquet(hist_path).select("history_id")
    assert ids.distinct().count() == after


def test_appended_acceptance_history_empties_the_queue(spark, small_dir, scratch):
    for name in ("order_docs", "api_calls", "status_history"):
        getattr(Store(spark, small_dir), name).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    rows = orders.acceptance_history_append(spark, scratch)
    ids = sorted(r["history_id"] for r in rows.collect())
    last = Store(spark, small_dir).status_history.agg(F.max("history_id")).first()[0]
    assert ids == list(range(last + 1, last + 1 + len(ids))) and ids
    orders.append_acceptance_history(rows, os.path.join(scratch, "status_history.parquet"))
    assert orders.acceptance_history_append(spark, scratch).count() == 0


def test_shipped_import_rerun_adds_nothing(spark, small_dir, scratch):
    s = Store(spark, small_dir)
    hist_path = os.path.join(scratch, "status_history")
    s.status_history.write.parquet(hist_path)
    first = orders.run_shipped_order_import(s.order_docs, spark.read.parquet(hist_path), scratch, AS_OF)
    n_new = first.count()
    assert spark.read.parquet(hist_path).count() == s.status_history.count() + n_new
    second = ops.shipped_order_import(s.order_docs, spark.read.parquet(hist_path))
    assert second.count() == 0
    stamps = spark.read.parquet(hist_path).filter(F.col("timestamp") == F.lit(AS_OF)).count()
    assert stamps == n_new


def test_quarantine_split(spark, odd_dir, scratch):
    docs = Store(spark, odd_dir).order_docs
    orders.quarantine_documents(docs, os.path.join(scratch, "valid"), os.path.join(scratch, "bad"))
    valid = spark.read.parquet(os.path.join(scratch, "valid"))
    bad = spark.read.parquet(os.path.join(scratch, "bad"))
    keys = docs.select("order_id", "fetched_at").distinct().count()
    assert valid.select("order_id", "fetched_at").distinct().count() + bad.count() == keys
    assert bad.filter(F.size("reasons") == 0).count() == 0


def test_manifest_and_import_ledger(spark, small_dir, scratch):
    manifest = shipping.export_manifest_job(spark, small_dir, AS_OF.date())
    n = manifest.count()
    shipping.run_export_manifest(manifest, os.path.join(scratch, "manifest"),
                                 os.path.join(scratch, "ledger"), AS_OF, sep="\t")
    written = spark.read.option("header", True).option("sep", "\t").csv(os.path.join(scratch, "manifest"))
    assert written.count() == n
    assert spark.read.parquet(os.path.join(scratch, "ledger")).count() == n
    numbers = spark.read.parquet(os.path.join(scratch, "ledger")).select(
        F.col("reference").alias("order_number"))
    again = shipping.export_manifest_job(spark, small_dir, AS_OF.date(), numbers)
    assert again.filter("already").count() == n


def test_manifest_file_has_the_layout_of_the_carrier(spark, small_dir, scratch):
    from shopfloor.operators import exports
    s = Store(spark, small_dir)
    # A made-up order and shipper.
    order = {c: None for c in s.order_export.columns} | {
        "order_number": "N-1", "status": "Awaiting shipment", "quantity": "2", "offer_sku": "S-1", "total_order_amount": "19.50",
        "shipping_first_name": " Ada ", "shipping_last_name": "Byron", "shipping_street_1": "1 Main St, rear",
        "shipping_additional_info": "Unit 4"}
    export = spark.createDataFrame([tuple(order.values())], s.order_export.schema)
    shipper = exports.Shipper(number="123", name="Shop", city="Town")
    shipping.run_export_manifest(exports.carrier_manifest(export, s.sku_listings, AS_OF.date()), os.path.join(scratch, "file"),
                                 os.path.join(scratch, "ledger"), AS_OF, shipper=shipper)
    lines = [r[0] for r in spark.read.text(os.path.join(scratch, "file")).collect()]
    assert lines[0].split(",") == list(exports.IMPORT_LAYOUT) and len(exports.IMPORT_LAYOUT) == 64
    assert lines[1].startswith('N-1,2x S-1,Ada Byron,"1 Main St, rear",,Unit 4,,,,CA,,,,,1,0,SR,1,2,2,123,,')
    assert ",Shop,,,,Town," in lines[1] and ",19.50,N-1," in lines[1]


def test_workflow_summary_counts(spark, small_dir):
    from shopfloor.plans import reports
    rows = {r["workflow"]: r for r in reports.workflow_summary(spark, small_dir).collect()}
    assert set(rows) == {"acceptance", "post_labels", "parcel_labels", "tracking", "cancellation"}
    for r in rows.values():
        assert r["found"] == r["succeeded"] + r["failed"] + r["undecided"]
    assert rows["acceptance"]["found"] == orders.acceptance_outcomes(spark, small_dir).count()


def test_cancellation_notes_and_artifact_events(spark, small_dir):
    decisions = shp.recorded_cancellations(Store(spark, small_dir).api_calls)
    assert decisions.filter("status is not null").count() == decisions.filter("notes is not null").count() > 0
    arts = shipping.label_artifacts(spark, small_dir)
    hist, failures = shipping.artifact_events(arts)
    ok = arts.filter("success").count()
    assert hist.count() == 2 * ok
    assert failures.count() == arts.filter("not success").count()


def _store_copy(spark, src, dst, names):
    s = Store(spark, src)
    for n in names:
        getattr(s, n).write.parquet(os.path.join(dst, n))


def test_label_creation_records_once(spark, small_dir, scratch):
    s = Store(spark, small_dir)
    _store_copy(spark, small_dir, scratch, ["status_history"])
    def hist():
        return spark.read.parquet(os.path.join(scratch, "status_history"))
    out = shipping.record_label_creation(spark, s.order_docs, hist(), s.shipments, s.api_calls, scratch,
                                         os.path.join(scratch, "shipments_v1"), "labels")
    n = out.count()
    ships = spark.read.parquet(os.path.join(scratch, "shipments_v1"))
    assert ships.count() == s.shipments.count() + n
    assert ships.select("shipment_id").distinct().count() == ships.count()
    after = hist().count()
    again = shipping.record_label_creation(spark, s.order_docs, hist(), ships, s.api_calls, scratch,
                                           os.path.join(scratch, "shipments_v2"), "labels")
    assert again.count() == 0 and hist().count() == after


def test_tracking_records_once(spark, small_dir, scratch):
    s = Store(spark, small_dir)
    _store_copy(spark, small_dir, scratch, ["status_history"])
    hist_path = os.path.join(scratch, "status_history")
    result = shipping.shp.tracking_update(
        shipping.ops.tracking_queue(s.shipments, spark.read.parquet(hist_path)).join(
            s.shipments.select("shipment_id", "created_at"), "shipment_id"), s.api_calls)
    decided = result.filter("outcome is not null").count()
    before = spark.read.parquet(hist_path).count()
    shipping.record_tracking(result, spark.read.parquet(hist_path), scratch)
    assert spark.read.parquet(hist_path).count() == before + decided
    again = shipping.shp.tracking_update(
        shipping.ops.tracking_queue(s.shipments, spark.read.parquet(hist_path)).join(
            s.shipments.select("shipment_id", "created_at"), "shipment_id"), s.api_calls)
    assert again.filter("outcome is not null").count() == 0


def test_cancellations_update_snapshot(spark, small_dir, scratch):
    s = Store(spark, small_dir)
    _store_copy(spark, small_dir, scratch, ["status_history"])
    hist_path, decisions = os.path.join(scratch, "status_history"), shp.recorded_cancellations(s.api_calls)

    def record(shipments, out):
        shipping.record_cancellations(shipments, decisions, spark.read.parquet(hist_path), scratch, os.path.join(scratch, out), AS_OF)
        return spark.read.parquet(os.path.join(scratch, out))

    first = record(s.shipments, "shipments_v1")
    decided = {r["order_id"]: r for r in decisions.filter("status is not null").collect()}
    before = {r["order_id"]: r for r in s.shipments.collect()}
    changed = [r for r in first.collect() if r != before[r["order_id"]]]
    assert changed and all((r["status"], r["notes"]) == (decided[r["order_id"]]["status"], decided[r["order_id"]]["notes"]) for r in changed)
    added = spark.read.parquet(hist_path).count() - s.status_history.count()
    assert added == sum(r["status"] != "cancellation_failed" for r in changed)
    second = record(first, "shipments_v2")
    assert first.exceptAll(second).count() == 0 and spark.read.parquet(hist_path).count() == added + s.status_history.count()


def test_bulk_cancellations_are_recorded(spark, small_dir, scratch):
    s = Store(spark, small_dir)
    _store_copy(spark, small_dir, scratch, ["status_history"])
    voids = s.api_calls.filter("endpoint = 'VoidShipment'").select(F.col("related_id").alias("identifier")).distinct()
    outcomes = shp.bulk_cancellation(voids, s.shipments, s.api_calls)
    shipping.record_bulk_cancellation(s.shipments, outcomes, spark.read.parquet(os.path.join(scratch, "status_history")),
                                      scratch, os.path.join(scratch, "shipments_v1"), AS_OF)
    snap = {r["order_id"]: r["status"] for r in spark.read.parquet(os.path.join(scratch, "shipments_v1")).collect()}
    done = outcomes.filter("outcome in ('cancelled', 'refund_requested', 'cancellation_failed')").collect()
    assert done and all(snap[r["identifier"]] == r["outcome"] for r in done)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("job", ["acceptance", "import", "cancellation"])
def test_a_stopped_job_is_completed_by_the_next(spark, small_dir, scratch, monkeypatch, job):
    """The job is stopped at each of its writes in turn and started again; in the end its tables
    hold what one undisturbed run writes."""
    s = Store(spark, small_dir)

    def run(folder):
        hist = os.path.join(folder, "status_history")
        if not os.path.exists(hist):
            s.status_history.write.parquet(hist)
        history = spark.read.parquet(hist)
        if job == "acceptance":
            orders.record_acceptance(orders.acceptance_run(s.order_docs, history, s.api_calls), history, hist,
                                     os.path.join(folder, "failures"))
        elif job == "import":
            orders.run_shipped_order_import(s.order_docs, history, folder, AS_OF)
        else:
            shipping.record_cancellations(s.shipments, shp.recorded_cancellations(s.api_calls), history, folder,
                                          tempfile.mkdtemp(prefix="shipments-") + "/new", AS_OF)

    def tables(folder):
        names = [n for n in ("status_history", "failures", "orders", "order_lines") if os.path.exists(os.path.join(folder, n))]
        return {n: sorted(map(repr, spark.read.parquet(os.path.join(folder, n)).drop("failure_id").collect())) for n in names}

    write, whole, stopped = DataFrameWriter.parquet, os.path.join(scratch, "whole"), os.path.join(scratch, "stopped")
    run(whole)
    for stop_at in range(2, 6):
        left = [stop_at]

        def parquet(self, path, *args, **kwargs):
            if "numbered" not in path and "status_history" not in path or path.startswith(scratch):
                left[0] -= 1
                if not left[0]:
                    raise Stopped
            return write(self, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
        try:
            run(stopped)
        except Stopped:
            continue
        finally:
            monkeypatch.setattr(DataFrameWriter, "parquet", write)
    run(stopped)
    assert tables(stopped) == tables(whole)


def test_parcel_labels_and_export_results(spark, small_dir, scratch):
    s = Store(spark, small_dir)
    _store_copy(spark, small_dir, scratch, ["status_history"])
    results = shipping.parcel_label_job(spark, small_dir)
    summary = shipping.record_parcel_labels(results, spark.read.parquet(os.path.join(scratch, "status_history")),
                                            scratch, AS_OF, "run-1").first()
    assert summary["found"] == results.count()
    assert summary["succeeded"] == results.filter("outcome = 'label_created'").count()
    updated = shipping.run_export_label_results(s.order_export, s.api_calls, os.path.join(scratch, "export"),
                                                os.path.join(scratch, "export_log"))
    written = spark.read.option("header", True).csv(os.path.join(scratch, "export"))
    assert written.count() == s.order_export.count() == updated.count()


def test_order_migration_writes(spark, small_dir, scratch):
    s = Store(spark, small_dir)
    result = orders.run_order_migration(s.order_docs, s.status_history, scratch)
    assert spark.read.parquet(os.path.join(scratch, "orders")).count() == result.count()
    assert spark.read.parquet(os.path.join(scratch, "status_history")).count() == result.count()


def test_order_migration_completes_after_a_stop(spark, small_dir, scratch):
    s = Store(spark, small_dir)
    store = os.path.join(scratch, "orders")
    pending = s.order_docs.filter("order_state = 'WAITING_ACCEPTANCE'")
    wanted = {(r.order_id, r.fetched_at) for r in pending.groupBy("order_id").agg(F.max("fetched_at").alias("fetched_at")).collect()}
    # A run that stopped behind the documents of the first days, before it wrote any history.
    early = pending.orderBy("fetched_at").limit(pending.count() // 2)
    orders.common.latest_documents(early).write.parquet(store)
    for _ in range(2):
        stored = logs.stored_rows(spark, os.path.join(scratch, "status_history"))
        orders.run_order_migration(s.order_docs, s.status_history if stored is None else stored, scratch)
        got = [(r.order_id, r.fetched_at) for r in orders.stored_orders(spark, scratch).collect()]
        assert len(got) == len(wanted) and set(got) == wanted
        history = spark.read.parquet(os.path.join(scratch, "status_history"))
        assert history.count() == history.select("order_id").distinct().count() == len(wanted)


def test_tracking_failures_are_recorded(spark, small_dir, scratch):
    s = Store(spark, small_dir)
    _store_copy(spark, small_dir, scratch, ["status_history"])
    hist_path = os.path.join(scratch, "status_history")
    result = shipping.shp.tracking_update(
        shipping.ops.tracking_queue(s.shipments, spark.read.parquet(hist_path)).join(
            s.shipments.select("shipment_id", "created_at"), "shipment_id"), s.api_calls)
    failed = result.filter("outcome = 'tracking_failed'").count()
    shipping.record_tracking(result, spark.read.parquet(hist_path), scratch)
    got = spark.read.parquet(os.path.join(scratch, "process_failures")).count() if failed else 0
    assert got == failed


class Stop(Exception):
    """Stands for a job that ends between two of its writes."""


@pytest.mark.parametrize("step", ["_append_history", "_append_failures", "finish_runs"])
def test_stopped_jobs_are_completed_by_a_rerun(spark, small_dir, scratch, monkeypatch, step):
    s = Store(spark, small_dir)
    _store_copy(spark, small_dir, scratch, ["status_history"])

    def read(name):
        return spark.read.parquet(os.path.join(scratch, name))

    def stop(*args):
        raise Stop

    decided = {r["order_id"]: r["outcome"] for r in shipping.label_creation_job(spark, small_dir).collect()}
    before = read("status_history").count()
    with monkeypatch.context() as m:
        m.setattr(logs if step == "finish_runs" else shipping, step, stop)
        with pytest.raises(Stop):
            shipping.record_label_creation(spark, s.order_docs, read("status_history"), s.shipments, s.api_calls,
                                           scratch, os.path.join(scratch, "v1"), "labels")
    for version in ("v2", "v3"):
        previous = read("v1" if version == "v2" else "v2")
        shipping.record_label_creation(spark, s.order_docs, read("status_history"), previous, s.api_calls,
                                       scratch, os.path.join(scratch, version), "labels")
    failed = sorted(o for o, outcome in decided.items() if outcome == "shipping_failed")
    assert decided and read("status_history").count() == before + len(decided)
    assert read("v3").count() == read("v3").select("order_id").distinct().count() == s.shipments.count() + len(decided)
    assert sorted(r["related_id"] for r in read("process_failures").collect()) == failed


def test_label_texts_come_from_the_next_label_call(spark):
    """Against a direct search, with many calls of one order over several days."""
    start = dt.datetime(2025, 3, 1, 20)
    rows = [(i, "carrier_post", "CreateShipment" if i % 3 else "GetLabel", "1-A" if i % 7 else "2-A", f"text {i}",
             start + dt.timedelta(hours=(i * 37 % 90) // (1 + i % 2) * (5 if i % 3 == 0 else 1))) for i in range(300)]
    calls = spark.createDataFrame([*rows, (999, "carrier_post", "CreateShipment", "1-A", "", None)],
                                  "call_id long, service string, endpoint string, related_id string, response_body string, timestamp timestamp")
    attempts = calls.filter("endpoint = 'CreateShipment'").select("related_id", "timestamp", F.col("call_id").alias("attempt_id"))
    found = {r["attempt_id"]: (r["label_text"], r["has_label"]) for r in shipping.shp._with_label_texts(attempts, calls).collect()}
    labels = [r for r in rows if r[2] == "GetLabel"]
    for r in rows:
        if r[2] == "CreateShipment":
            later = [(x[5], x[0], x[4]) for x in labels if x[3] == r[3] and x[5] >= r[5]]
            assert found[r[0]] == ((min(later)[2], True) if later else (None, False))
    assert found[999] == (None, False) and len(found) == attempts.count()
