"""Run reports over the recorded workflows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import logs
from shopfloor.operators import orders as ops
from shopfloor.operators import shipping as shp
from shopfloor.operators.call_sequences import match_calls
from shopfloor.session import work_folder
from shopfloor.sources.tables import Store


def _summary(outcomes: DataFrame, workflow: str, success: tuple[str, ...]) -> DataFrame:
    ok = F.col("outcome").isin(*success)
    return outcomes.agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(F.col("outcome").isNotNull() & ~ok).alias("failed"),
        F.count_if(F.col("outcome").isNull()).alias("undecided"),
    ).select(F.lit(workflow).alias("workflow"), "found", "succeeded", "failed", "undecided")


def workflow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders found, succeeded, failed and undecided per workflow over the recorded calls:
    acceptance, post-carrier labels, parcel-carrier labels, tracking, cancellation."""
    s = Store(spark, data_dir)
    matched = match_calls(s.api_calls, {
        "acceptance": ops.ACCEPTANCE, "post_labels": shp.POST_LABELS, "parcel_labels": shp.PARCEL_LABELS,
        "tracking": shp.TRACKING, "cancellation": shp.CANCELLATION})
    matched = logs.materialize(matched, work_folder(spark, "workflow-calls"))

    def of(workflow: str) -> DataFrame:
        return matched.filter(F.col("workflow") == workflow)

    parcel = of("parcel_labels").select(F.when(F.col("first.text").isNotNull(), "label_created").otherwise("failed").alias("outcome"))
    parts = [
        _summary(ops.acceptance_decisions(of("acceptance")), "acceptance", ("accepted",)),
        _summary(shp.label_decisions(of("post_labels"), s.order_docs, require_label=True), "post_labels", ("label_created",)),
        _summary(parcel, "parcel_labels", ("label_created",)),
        _summary(shp.tracking_decisions(of("tracking")), "tracking", ("shipped",)),
        _summary(shp.cancellation_decisions(of("cancellation")), "cancellation", ("cancelled", "refund_requested")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
