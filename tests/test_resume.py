"""Resumable jobs continue after a stop and notice corrected input."""

from __future__ import annotations

import datetime as dt

import pytest
from comparing import rows
from pyspark.sql import functions as F

from starhouse.operators import history
from starhouse.plans.build import replay_resumable, replayed_history
from starhouse.sources.layers import Layers

SCHEMA = ("order_item_id long, extracted_at timestamp_ntz, order_date_dateorders timestamp_ntz, customer_id long, "
          "customer_fname string, customer_lname string, customer_segment string, customer_city string, "
          "customer_state string, customer_country string, customer_zipcode double")


def deliveries(spark, segments):
    """Made-up customers, one batch a month; ``segments`` holds each batch's segment."""
    return spark.createDataFrame(
        [(10 * m + c, dt.datetime(2022, m, 1), dt.datetime(2021, 12, m), c, "Ana", None, s if c == 1 else "Home", "Lima", None, "PE", 1.0)
         for m, s in enumerate(segments, 1) for c in (1, 2)], SCHEMA)


@pytest.mark.parametrize("chunk", [1, 2, 50])
def test_replay_follows_a_correction_that_keeps_the_row_count(spark, scratch_dir, chunk):
    layers = Layers(spark, root=scratch_dir)
    for segments in ("AABBC", "AABBC", "ABBBC", "ABBBCD"):
        staged = deliveries(spark, segments)
        got = replay_resumable(layers, staged, history.CUSTOMER, f"resume_{chunk}", chunk=chunk)
        assert rows(got) == rows(replayed_history(staged, history.CUSTOMER))


def test_stopped_replay_keeps_its_finished_chunks(spark, scratch_dir, monkeypatch):
    staged, applied, apply = deliveries(spark, "ABCDE"), [], history.apply_batches

    def stops_at_third(dim, variants, spec):
        applied.append(variants.agg(F.min(history.LOAD)).first()[0].month)
        if len(applied) == 3:
            raise RuntimeError("stopped")
        return apply(dim, variants, spec)

    monkeypatch.setattr(history, "apply_batches", stops_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        replay_resumable(Layers(spark, root=scratch_dir), staged, history.CUSTOMER, "stopped", chunk=1)
    got = replay_resumable(Layers(spark, root=scratch_dir), staged, history.CUSTOMER, "stopped", chunk=1)
    assert applied == [2, 3, 4, 4, 5]
    monkeypatch.undo()
    assert rows(got) == rows(replayed_history(staged, history.CUSTOMER))
