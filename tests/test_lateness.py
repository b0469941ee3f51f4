"""Late shares known at order time follow their definition and read every instant once (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starhouse.operators.lateness import late_risk_features

SCHEMA = ("order_item_id long, order_id long, customer_id long, order_date_dateorders timestamp_ntz, shipping_date_dateorders timestamp_ntz, "
          "order_region string, shipping_mode string, sales double, late_delivery_risk long")


def test_route_share_covers_28_days_without_a_sliding_frame(spark):
    pick, start = random.Random(4), dt.datetime(2022, 1, 1)
    lines = []
    for i in range(300):
        ordered = start + dt.timedelta(days=pick.randrange(90))
        shipped = ordered + dt.timedelta(days=pick.choice([0, 2, 28])) if i % 9 else None
        lines.append((i, i // 2, i % 40, ordered, shipped, pick.choice(["North", "South", None]), "First", 1.0, pick.choice([0, 1, None])))
    found = late_risk_features(spark.createDataFrame(lines, SCHEMA))

    def share(line):
        labels = [o[8] for o in lines if o[5] == line[5] is not None and o[1] != line[1] and o[4] and o[8] is not None
                  and line[3] - dt.timedelta(days=28) <= o[4] < line[3]]
        return sum(labels) / len(labels) if labels else None

    assert {r.order_item_id: r.route_late_share for r in found.collect()} == {line[0]: share(line) for line in lines}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition" in plan and "RangeFrame, -" not in plan


def test_model_features_are_computed_once(spark):
    from starhouse.operators.model import MODEL_INPUTS, train_and_score
    texts = [c for c in MODEL_INPUTS if c not in ("late_delivery_risk", "days_for_shipment_scheduled", "order_date_dateorders", "order_item_quantity")]
    computed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    ids = spark.range(0, 40, 1, 2)
    lines = ids.mapInPandas(seen, ids.schema).select(
        F.col("id").alias("order_item_id"), (F.col("id") % 2).alias("late_delivery_risk"), (F.col("id") % 3).alias("days_for_shipment_scheduled"),
        F.make_date(F.lit(2023), F.col("id").cast("int") % 12 + 1, F.lit(1)).cast("timestamp_ntz").alias("extracted_at"),
        F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz").alias("order_date_dateorders"), F.lit(1).alias("order_item_quantity"),
        *[(F.col("id") % 2).cast("string").alias(c) for c in texts])
    _, scored = train_and_score(lines, dt.datetime(2023, 7, 1))
    assert scored.count() == 18 and computed.value == 40
