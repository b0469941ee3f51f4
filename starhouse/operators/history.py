"""Type 2 history (slowly changing dimensions) as set-based DataFrame jobs.

A versioned dimension holds a surrogate key, a natural key, tracked and
carried attributes, and a validity interval of whole days (effective_from to
effective_to, both included; a NULL end is open) with an is_current flag.

The upsert rule, per natural key and batch: the key's *variant* is its staged
row with the latest order date (NULL counts as latest, ties go to the highest
order_item_id). A key is unchanged when some current row equals its variant in
every tracked column (NULLs equal). Otherwise all its current rows close the
day before the load date and the variant opens a new current version. New
surrogate keys continue after the largest existing one, in batch order and
then natural-key order.

``apply_batches`` applies any number of batches in one pass instead of one job
per batch: within a key, a variant starts a new version exactly when it
differs from the version current before it, which is the previous variant
once the key has changed at least once, and the set of current rows before
that. One shuffle on the natural key and a window over each key's batches
give the whole history; the replay of years of monthly batches costs about as
much as a single upsert.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.timestamps import wall_clock
from starhouse.operators.dimensions import (CUSTOMER_COLUMNS, PRODUCT_COLUMNS,
                                            customer_attributes, latest_per_key,
                                            product_attributes)
from starhouse.operators.keys import assign_keys, max_key
from starhouse.session import reliable_checkpoint


@dataclass(frozen=True)
class VersionSpec:
    """How a versioned dimension is fed from staged order lines."""

    key: str                      # natural key in the dimension
    source_key: str               # natural key in staged rows
    sk: str                       # surrogate key
    tracked: tuple[str, ...]      # attributes whose change opens a version
    carried: tuple[str, ...]      # attributes copied into new versions only
    attributes: Callable[[], dict]
    columns: tuple[str, ...]
    inputs: tuple[str, ...]       # staged columns that the attributes are made of


CUSTOMER = VersionSpec("customer_id", "customer_id", "customer_sk",
                       ("segment", "city", "state", "country", "zipcode"), ("customer_name",),
                       customer_attributes, CUSTOMER_COLUMNS,
                       ("customer_fname", "customer_lname", "customer_segment", "customer_city", "customer_state",
                        "customer_country", "customer_zipcode"))
PRODUCT = VersionSpec("product_id", "product_card_id", "product_sk",
                      ("product_name", "category_name", "department_name", "product_price"), (),
                      product_attributes, PRODUCT_COLUMNS,
                      ("product_name", "category_name", "department_name", "product_price"))

SEQ = "_batch_seq"
LOAD = "_load_date"
# Of a stored row: the batches that added and closed it, and its end before it was closed.
ADDED = "_added_by"
CLOSED = "_closed_by"
UNTIL = "_until"


def _any_differs(left: Callable[[str], Column], right: Callable[[str], Column],
                 cols: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [~left(c).eqNullSafe(right(c)) for c in cols])


def staged_variants(staged: DataFrame, spec: VersionSpec, batch_cols: tuple[str, ...] = ()) -> DataFrame:
    """The variant of every natural key (per batch when ``batch_cols`` are given)."""
    rows = staged.withColumn(spec.key, F.col(spec.source_key))
    return latest_per_key(rows, spec.key, spec.attributes(), extra_keys=batch_cols)


def _current_matches(variants: DataFrame, dim: DataFrame, spec: VersionSpec) -> DataFrame:
    """Flag each variant that equals some current row of its key (NULL-safe)."""
    base = (dim.where("is_current").select(spec.key, *spec.tracked).distinct()
            .select(*[F.col(c).alias(f"_b_{c}") for c in (spec.key, *spec.tracked)])
            .withColumn("_in_base", F.lit(True)))
    cond = [F.col(spec.key) == F.col(f"_b_{spec.key}")]
    cond += [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in spec.tracked]
    joined = variants.join(base, cond, "left")
    return joined.select(*variants.columns, F.col("_in_base").isNotNull().alias("_matches"))


def version_changes(dim: DataFrame, variants: DataFrame, spec: VersionSpec) -> DataFrame:
    """Variants that open a new version, with their validity within the sequence."""
    flagged = _current_matches(variants, dim, spec)
    by_key = Window.partitionBy(spec.key).orderBy(SEQ)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    missed_before = F.coalesce(F.max(F.when(~F.col("_matches"), 1).otherwise(0)).over(earlier), F.lit(0))
    differs_prev = _any_differs(F.col, lambda c: F.lag(c).over(by_key), spec.tracked)
    changed = F.when(missed_before == 1, differs_prev).otherwise(~F.col("_matches"))
    changes = flagged.withColumn("_changed", changed).where("_changed").drop("_changed", "_matches")
    next_load = F.lead(LOAD).over(by_key)
    return changes.withColumns({
        CLOSED: F.lead(SEQ).over(by_key),
        "effective_from": F.col(LOAD),
        "effective_to": F.date_sub(next_load, 1),
        "is_current": next_load.isNull(),
    })


def close_changed(dim: DataFrame, changes: DataFrame, spec: VersionSpec) -> DataFrame:
    """The dimension with every current row of a changed key closed.

    A row closes the day before the key's first change. A load date earlier
    than the start of the row it closes is rejected: the job fails. ADDED, CLOSED
    and UNTIL follow the dimension's columns.
    """
    first = (changes.groupBy(spec.key).agg(F.min_by(LOAD, SEQ).alias("_close_on"), F.min(SEQ).alias("_close_by"))
             .withColumnRenamed(spec.key, "_c_key"))
    joined = dim.join(first, F.col(spec.key) == F.col("_c_key"), "left")
    closing = F.col("is_current") & F.col("_close_on").isNotNull()
    guard = F.when(closing & (F.col("_close_on") < F.col("effective_from")),
                   F.raise_error(F.concat(F.lit("load date "), F.col("_close_on").cast("string"),
                                          F.lit(" is before the start of version "),
                                          F.col(spec.sk).cast("string"))))
    return joined.select(*[
        F.when(closing, F.coalesce(guard.cast("date"), F.date_sub("_close_on", 1)))
        .otherwise(F.col("effective_to")).alias("effective_to") if c == "effective_to"
        else F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current")
        if c == "is_current" else F.col(c)
        for c in spec.columns],
        F.lit(None).cast(changes.schema[SEQ].dataType).alias(ADDED), F.when(closing, F.col("_close_by")).alias(CLOSED),
        F.col("effective_to").alias(UNTIL))


def number_new_versions(changes: DataFrame, spec: VersionSpec, start: int,
                        materialized: bool = False) -> DataFrame:
    """Surrogate keys for new versions: after ``start``, in batch then natural-key order."""
    keyed = assign_keys(changes, [SEQ, spec.key], spec.sk, start=start, materialized=materialized)
    return keyed.select(*spec.columns, F.col(SEQ).alias(ADDED), CLOSED, F.lit(None).cast("date").alias(UNTIL))


def apply_steps(dim: DataFrame, variants: DataFrame, spec: VersionSpec) -> DataFrame:
    """The dimension of ``apply_batches`` with the columns that ``columns_after`` reads each batch's state from.

    The changed variants (usually a small share of the batch) are checkpointed
    once, since both the closing of old versions and the numbering of new ones
    read them.
    """
    changes = reliable_checkpoint(version_changes(dim, variants, spec))
    closed = close_changed(dim, changes, spec)
    added = number_new_versions(changes, spec, max_key(dim, spec.sk), materialized=True)
    return closed.unionByName(added)


def apply_batches(dim: DataFrame, variants: DataFrame, spec: VersionSpec) -> DataFrame:
    """Apply batches of variants, in ``_batch_seq`` order, to a versioned dimension.

    ``variants`` has one row per (natural key, batch) with ``_batch_seq`` (any
    orderable value), ``_load_date`` and the spec's attributes. Returns the
    whole new dimension.
    """
    return apply_steps(dim, variants, spec).select(*spec.columns)


def columns_after(spec: VersionSpec, batch: int) -> tuple[str, str]:
    """SQL columns and condition that read the dimension as it was after ``batch`` from the rows of ``apply_steps``."""
    earlier = {"effective_to": f"IF({CLOSED} > {batch}, {UNTIL}, effective_to) AS effective_to",
               "is_current": f"({CLOSED} > {batch} OR is_current) IS TRUE AS is_current"}
    return ", ".join(earlier.get(c, c) for c in spec.columns), f"{ADDED} IS NULL OR {ADDED} <= {batch}"


def _single_batch(staged: DataFrame, spec: VersionSpec, load_date: dt.date) -> DataFrame:
    return (staged_variants(staged, spec)
            .withColumns({SEQ: F.lit(0), LOAD: F.lit(load_date)}))


def upsert(dim: DataFrame, staged: DataFrame, spec: VersionSpec, load_date: dt.date) -> DataFrame:
    """Type 2 upsert of one staged batch; applying it twice changes nothing."""
    return apply_batches(dim, _single_batch(staged, spec, load_date), spec)


def expire(dim: DataFrame, staged: DataFrame, spec: VersionSpec, load_date: dt.date) -> DataFrame:
    """Expiry half of the upsert: every dimension row, changed keys closed, none added."""
    changes = version_changes(dim, _single_batch(staged, spec, load_date), spec)
    return close_changed(dim, changes, spec).select(*spec.columns)


def new_versions(dim: DataFrame, staged: DataFrame, spec: VersionSpec,
                 load_date: dt.date) -> DataFrame:
    """Insert half of the upsert: the new open versions only."""
    changes = version_changes(dim, _single_batch(staged, spec, load_date), spec)
    return number_new_versions(changes, spec, max_key(dim, spec.sk)).select(*spec.columns)


def replay(seed: DataFrame, staged: DataFrame, spec: VersionSpec,
           batch_col: str = "extracted_at") -> DataFrame:
    """Apply every batch of ``staged`` later than the seed's, in batch order, to ``seed``.

    The load date of a batch is the calendar date of its batch timestamp.
    """
    later = staged.where(F.col(batch_col) > wall_clock(staged.agg(F.min(batch_col)).first()[0]))
    variants = (staged_variants(later, spec, (batch_col,))
                .withColumns({SEQ: F.col(batch_col), LOAD: F.to_date(batch_col)}))
    return apply_batches(seed, variants, spec)


def current_rows(dim: DataFrame) -> DataFrame:
    """Versions flagged current; several current rows of one key all appear."""
    return dim.where(F.col("is_current"))


def changed_keys(dim: DataFrame, staged: DataFrame, spec: VersionSpec) -> DataFrame:
    """Current rows whose key has any distinct staged variant differing in a tracked column."""
    attrs = spec.attributes()
    src = (staged.where(F.col(spec.source_key).isNotNull())
           .select(F.col(spec.source_key).alias("_s_key"),
                   *[attrs[c].alias(f"_s_{c}") for c in spec.tracked]).distinct())
    cond = (F.col(spec.key) == F.col("_s_key")) & _any_differs(
        F.col, lambda c: F.col(f"_s_{c}"), spec.tracked)
    return dim.where("is_current").join(src, cond, "left_semi").select(spec.sk, spec.key)


def unmatched_rows(staged: DataFrame, dim: DataFrame, spec: VersionSpec) -> DataFrame:
    """Distinct staged (key, tracked) tuples equal to no current row, NULLs equal."""
    attrs = spec.attributes()
    src = (staged.where(F.col(spec.source_key).isNotNull())
           .select(F.col(spec.source_key).alias(spec.key),
                   *[attrs[c].alias(c) for c in spec.tracked]).distinct())
    cur = dim.where("is_current").select(*[F.col(c).alias(f"_d_{c}") for c in (spec.key, *spec.tracked)])
    cond = [F.col(spec.key) == F.col(f"_d_{spec.key}")]
    cond += [F.col(c).eqNullSafe(F.col(f"_d_{c}")) for c in spec.tracked]
    return src.join(cur, cond, "left_anti")


def upsert_all_variants(dim: DataFrame, staged: DataFrame, spec: VersionSpec,
                        load_date: dt.date) -> DataFrame:
    """The all-variants upsert: two set statements over every distinct staged variant.

    Step 1 closes each current row that any staged variant of its key
    differs from (NULL-safe). Step 2 inserts every distinct staged variant
    with no equal current row left, comparing by plain equality (a NULL never
    matches) except the zip code, where NULL reads as empty text. A key with
    two variants ends with two current rows, and a NULL attribute adds a row
    on every run: it is neither idempotent nor one-current-row-per-key.
    """
    attrs = spec.attributes()
    closing = changed_keys(dim, staged, spec).select(F.col(spec.sk).alias("_close_sk"))
    joined = dim.join(closing, F.col(spec.sk) == F.col("_close_sk"), "left")
    shut = F.col("_close_sk").isNotNull()
    step1 = joined.select(*[
        F.when(shut, F.lit(load_date - dt.timedelta(days=1))).otherwise(F.col(c)).alias(c)
        if c == "effective_to" else
        F.when(shut, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current" else F.col(c)
        for c in spec.columns])
    src = (staged.where(F.col(spec.source_key).isNotNull())
           .select(F.col(spec.source_key).alias(spec.key),
                   *[attrs[c].alias(c) for c in (*spec.carried, *spec.tracked)]).distinct())
    cur = step1.where("is_current").select(*[F.col(c).alias(f"_d_{c}")
                                             for c in (spec.key, *spec.tracked)])
    cond = [F.col(spec.key) == F.col(f"_d_{spec.key}")]
    for c in spec.tracked:
        if c == "zipcode":
            cond.append(F.coalesce(F.col(c), F.lit("")) == F.coalesce(F.col(f"_d_{c}"), F.lit("")))
        else:
            cond.append(F.col(c) == F.col(f"_d_{c}"))
    fresh = src.join(cur, cond, "left_anti").withColumns({
        SEQ: F.lit(0), "effective_from": F.lit(load_date),
        "effective_to": F.lit(None).cast("date"), "is_current": F.lit(True)})
    keyed = assign_keys(fresh, [spec.key, *spec.carried, *spec.tracked], spec.sk,
                        start=max_key(dim, spec.sk))
    return step1.unionByName(keyed.select(*spec.columns))


def check_history(dim: DataFrame, key: str, sk: str) -> DataFrame:
    """Problems of the type 2 shape, one row per (key, problem) with the rows showing it.

    Problems: several_current, open_not_current, closed_but_current and
    overlap (versions sharing a day). Overlaps are found with a sweep over
    each key's versions in start order, never by pairing versions: a version
    overlaps another exactly when an earlier-starting one ends on or after
    its start, or the next-starting one starts on or before its end. Empty
    versions (ending before they start) overlap nothing.
    """
    far = F.lit(dt.date(9999, 12, 31))
    end = F.coalesce(F.col("effective_to"), far)
    nonempty = dim.where(F.col("effective_to").isNull() | (F.col("effective_to") >= F.col("effective_from")))
    order = Window.partitionBy(key).orderBy("effective_from", sk)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    overlapping = (nonempty.select(key, sk, "effective_from", end.alias("_end"))
                   .withColumn("_overlaps",
                               (F.max("_end").over(before) >= F.col("effective_from"))
                               | (F.lead("effective_from").over(order) <= F.col("_end")))
                   .where("_overlaps").groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("problem", F.lit("overlap")))
    flags = dim.groupBy(key).agg(
        F.count_if(F.col("is_current")).alias("several_current"),
        F.count_if(F.col("effective_to").isNull() & ~F.col("is_current")).alias("open_not_current"),
        F.count_if(F.col("effective_to").isNotNull() & F.col("is_current")).alias("closed_but_current"))
    shaped = (flags.unpivot(key, ["several_current", "open_not_current", "closed_but_current"],
                            "problem", "rows")
              .where(F.when(F.col("problem") == "several_current", F.col("rows") > 1)
                     .otherwise(F.col("rows") > 0)))
    return shaped.unionByName(overlapping.select(key, "problem", "rows")) \
        .select(key, "problem", F.col("rows").cast("bigint").alias("rows"))


def segment_migration(dim: DataFrame, key: str = "customer_id", sk: str = "customer_sk",
                      attribute: str = "segment") -> DataFrame:
    """Counts of consecutive version pairs whose attribute changed, by old and new value."""
    order = Window.partitionBy(key).orderBy("effective_from", sk)
    pairs = (dim.select(key, F.lag(attribute).over(order).alias("from_segment"),
                        F.col(attribute).alias("to_segment"),
                        F.lag(sk).over(order).alias("_prev"))
             .where(F.col("_prev").isNotNull() & ~F.col("from_segment").eqNullSafe(F.col("to_segment"))))
    return pairs.groupBy("from_segment", "to_segment").agg(
        F.count_distinct(key).alias("customers"), F.count(F.lit(1)).alias("changes"))
