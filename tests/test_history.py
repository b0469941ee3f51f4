"""Type 2 history: the upsert's edge cases, idempotence, and replay against a brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starhouse.operators import history

D = dt.date
TS = dt.datetime
CUSTOMER_DIM = ("customer_sk long, customer_id long, customer_name string, segment string, city string, "
                "state string, country string, zipcode string, effective_from date, effective_to date, "
                "is_current boolean")
STAGED = ("order_item_id long, customer_id long, customer_fname string, customer_lname string, "
          "customer_segment string, customer_city string, customer_state string, customer_country string, "
          "customer_zipcode double, order_date_dateorders timestamp_ntz")
LOAD = D(2024, 3, 28)


def dim_1001(spark, city="Springfield", zipcode="12345"):
    return spark.createDataFrame(
        [(1, 1001, "Ann Lee", "Consumer", city, "IL", "US", zipcode, D(2015, 1, 1), None, True)], CUSTOMER_DIM)


def staged(spark, rows):
    full = [(i + 1, cid, "Ann", lname, seg, city, "IL", "US", z, ts)
            for i, (cid, lname, seg, city, z, ts) in enumerate(rows)]
    return spark.createDataFrame(full, STAGED)


def current(df):
    return sorted((r.customer_id, r.segment, r.city, r.effective_from, r.customer_sk)
                  for r in df.where("is_current").collect())


def test_tracked_change_closes_and_opens(spark):
    out = history.upsert(dim_1001(spark), staged(spark, [(1001, "Lee", "Corporate", "Springfield", 12345.0,
                                                          TS(2024, 3, 1))]), history.CUSTOMER, LOAD)
    got = {r.customer_sk: (r.segment, r.effective_from, r.effective_to, r.is_current) for r in out.collect()}
    assert got == {1: ("Consumer", D(2015, 1, 1), D(2024, 3, 27), False),
                   2: ("Corporate", LOAD, None, True)}


def test_no_change_missing_key_and_name_only_change(spark):
    dim = dim_1001(spark)
    same = staged(spark, [(1001, "Other", "Consumer", "Springfield", 12345.0, TS(2024, 3, 1))])
    assert sorted(map(tuple, history.upsert(dim, same, history.CUSTOMER, LOAD).collect())) == \
        sorted(map(tuple, dim.collect()))
    other = staged(spark, [(1002, "Kim", "Consumer", "Salem", 97301.0, TS(2024, 3, 1))])
    out = history.upsert(dim, other, history.CUSTOMER, LOAD)
    assert current(out) == [(1001, "Consumer", "Springfield", D(2015, 1, 1), 1),
                            (1002, "Consumer", "Salem", LOAD, 2)]


def test_latest_variant_wins_and_null_date_counts_as_latest(spark):
    dim = dim_1001(spark)
    two = staged(spark, [(1001, "Lee", "Corporate", "Springfield", 12345.0, TS(2024, 3, 1)),
                         (1001, "Lee", "Consumer", "Springfield", 12345.0, TS(2024, 3, 5))])
    assert current(history.upsert(dim, two, history.CUSTOMER, LOAD)) == current(dim)
    undated = staged(spark, [(1001, "Lee", "Consumer", "Springfield", 12345.0, TS(2024, 3, 5)),
                             (1001, "Lee", "Home Office", "Springfield", 12345.0, None)])
    assert current(history.upsert(dim, undated, history.CUSTOMER, LOAD))[0][1] == "Home Office"


def test_nulls_compare_equal(spark):
    dim = dim_1001(spark, city=None, zipcode=None)
    batch = staged(spark, [(1001, "Lee", "Consumer", None, None, TS(2024, 3, 1))])
    assert history.upsert(dim, batch, history.CUSTOMER, LOAD).count() == 1


def test_all_variants_upsert_keeps_its_quirks(spark):
    dim = dim_1001(spark, city=None)
    batch = staged(spark, [(1001, "Lee", "Corporate", None, 12345.0, TS(2024, 3, 1)),
                           (1001, "Lee", "Consumer", None, 12345.0, TS(2024, 3, 5))])
    out = history.upsert_all_variants(dim, batch, history.CUSTOMER, LOAD)
    assert len(current(out)) == 2  # both variants become current


def test_second_change_on_the_same_day_leaves_an_empty_version(spark):
    dim = dim_1001(spark)
    first = history.upsert(dim, staged(spark, [(1001, "Lee", "Corporate", "Springfield", 12345.0,
                                                TS(2024, 3, 1))]), history.CUSTOMER, LOAD)
    second = history.upsert(first, staged(spark, [(1001, "Lee", "Home Office", "Springfield", 12345.0,
                                                   TS(2024, 3, 2))]), history.CUSTOMER, LOAD)
    middle = second.where("customer_sk = 2").first()
    assert (middle.effective_from, middle.effective_to) == (LOAD, D(2024, 3, 27))


def test_null_key_is_skipped_and_early_load_date_is_rejected(spark):
    dim = dim_1001(spark)
    batch = staged(spark, [(None, "Lee", "Corporate", "Springfield", 12345.0, TS(2024, 3, 1))])
    assert history.upsert(dim, batch, history.CUSTOMER, LOAD).count() == 1
    change = staged(spark, [(1001, "Lee", "Corporate", "Springfield", 12345.0, TS(2014, 3, 1))])
    with pytest.raises(Exception, match="is before the start of version"):
        history.upsert(dim, change, history.CUSTOMER, D(2014, 6, 1)).collect()


def test_float_price_noise_is_not_a_change(spark):
    dim = spark.createDataFrame([(1, 7, "Lamp", "Home", "Deco", 19.99, D(2019, 1, 1), None, True)],
                                "product_sk long, product_id long, product_name string, category_name string, "
                                "department_name string, product_price double, effective_from date, "
                                "effective_to date, is_current boolean") \
        .withColumn("product_price", F.col("product_price").cast("decimal(10,2)"))
    batch = spark.createDataFrame([(1, 7, "Lamp", "Home", "Deco", 19.989999, TS(2024, 3, 1))],
                                  "order_item_id long, product_card_id long, product_name string, "
                                  "category_name string, department_name string, product_price double, "
                                  "order_date_dateorders timestamp_ntz")
    assert history.upsert(dim, batch, history.PRODUCT, LOAD).count() == 1


# --- brute force: the upsert rule applied batch by batch in plain Python -------------------

SEGMENTS = ["Consumer", "Corporate", "Home Office", None]


def brute_force(dim_rows, batches):
    """Sequential application of the stated upsert rule, one batch at a time."""
    dim = [list(r) for r in dim_rows]
    for load, variants in batches:
        next_sk = max([r[0] for r in dim], default=0)
        for cid in sorted(variants):
            seg = variants[cid]
            cur = [r for r in dim if r[1] == cid and r[10]]
            if any(r[3] == seg for r in cur):
                continue
            for r in cur:
                r[9], r[10] = load - dt.timedelta(days=1), False
            next_sk += 1
            dim.append([next_sk, cid, "Ann Lee", seg, "C", "IL", "US", "1", load, None, True])
    return sorted(tuple(r) for r in dim)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.dictionaries(st.integers(1, 6), st.sampled_from(SEGMENTS), max_size=6),
                min_size=1, max_size=4))
def test_batches_in_one_pass_equal_sequential_upserts(spark, batches):
    seed = [(i, i, "Ann Lee", "Consumer", "C", "IL", "US", "1", D(2019, 1, 1), None, True) for i in (1, 2, 3)]
    loads = [(D(2020, 1 + i, 1), b) for i, b in enumerate(batches)]
    rows = []
    for i, (load, variants) in enumerate(loads):
        for cid, seg in variants.items():
            rows.append((len(rows) + 1, cid, "Ann", "Lee", seg, "C", "IL", "US", 1.0,
                         dt.datetime.combine(load, dt.time()) - dt.timedelta(days=3), i, load))
    want = brute_force(seed, loads)
    dim = spark.createDataFrame(seed, CUSTOMER_DIM)
    if rows:
        batch = spark.createDataFrame(rows, STAGED + ", _batch_seq long, _load_date date")
        variants = history.staged_variants(batch, history.CUSTOMER, ("_batch_seq", "_load_date"))
        got = sorted(tuple(r) for r in history.apply_batches(dim, variants, history.CUSTOMER).collect())
    else:
        got = sorted(tuple(r) for r in dim.collect())
    assert got == want


def test_upsert_is_idempotent_and_keeps_one_current_row(spark):
    rng = random.Random(7)
    seed = [(i, i, "Ann Lee", "Consumer", "C", "IL", "US", "1", D(2019, 1, 1), None, True) for i in range(1, 30)]
    batch = staged(spark, [(rng.randint(1, 40), "Lee", rng.choice(SEGMENTS), "C", 1.0, TS(2024, 3, 1))
                           for _ in range(60)])
    once = history.upsert(spark.createDataFrame(seed, CUSTOMER_DIM), batch, history.CUSTOMER, LOAD)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = history.upsert(once, batch, history.CUSTOMER, LOAD)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert history.check_history(twice, "customer_id", "customer_sk").count() == 0


def test_check_history_finds_planted_problems(spark):
    dim = spark.createDataFrame([
        (1, 1, "a", "A", None, None, None, None, D(2019, 1, 1), None, True),
        (2, 1, "a", "B", None, None, None, None, D(2020, 1, 1), None, True),      # second current, overlap
        (3, 2, "b", "A", None, None, None, None, D(2019, 1, 1), None, False),     # open, not current
        (4, 3, "c", "A", None, None, None, None, D(2019, 1, 1), D(2019, 5, 1), True),   # closed, current
        (5, 4, "d", "A", None, None, None, None, D(2019, 1, 1), D(2019, 5, 1), False),
        (6, 4, "d", "B", None, None, None, None, D(2019, 5, 2), D(2019, 5, 1), False),  # empty version
        (7, 4, "d", "C", None, None, None, None, D(2019, 5, 2), None, True),
    ], CUSTOMER_DIM)
    got = {(r.customer_id, r.problem, r.rows) for r in
           history.check_history(dim, "customer_id", "customer_sk").collect()}
    assert got == {(1, "several_current", 2), (1, "overlap", 2), (2, "open_not_current", 1),
                   (3, "closed_but_current", 1)}


def test_segment_migration_counts_consecutive_pairs(spark):
    dim = spark.createDataFrame([
        (1, 1, "a", "A", None, None, None, None, D(2019, 1, 1), D(2019, 12, 31), False),
        (2, 1, "a", "B", None, None, None, None, D(2020, 1, 1), D(2020, 12, 31), False),
        (3, 1, "a", "A", None, None, None, None, D(2021, 1, 1), None, True),
        (4, 2, "b", "A", None, None, None, None, D(2019, 1, 1), D(2019, 12, 31), False),
        (5, 2, "b", "B", None, None, None, None, D(2020, 1, 1), None, True),
    ], CUSTOMER_DIM)
    got = {tuple(r) for r in history.segment_migration(dim).collect()}
    assert got == {("A", "B", 2, 2), ("B", "A", 1, 1)}
