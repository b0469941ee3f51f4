"""URL filters: the longest host-and-path rule that fits a URL, by a sorted sweep.

A rule's host with its labels reversed, then its path, is a prefix of the keys it
covers, so it covers one interval of sorted keys. Intervals of one host are nested
or apart. A stack of open rules turns them into boundaries, each with the
innermost rule from there on; sorted together with the URLs' keys, the last
boundary before a key names its rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: URLs of one host are swept in so many slices, each with that host's boundaries.
SLICES = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, with A-Z lower-cased; empty without ://."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _reversed(host: str | Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _boundaries(rules: DataFrame) -> DataFrame:
    """(site, key, active): from ``key`` on, ``active`` is the innermost rule of that site, or null.

    The rules of one host are folded in one row, so they have to fit there; URLs
    are never gathered.
    """
    opened = F.struct(F.encode("path", "UTF-8").alias("key"), F.lit(1).alias("opens"), "rule", "verdict", "size")
    closed = F.struct(F.concat(F.encode("path", "UTF-8"), F.lit(b"\xff")).alias("key"), F.lit(0).alias("opens"), "rule", "verdict", "size")
    events = (rules.select("site", F.explode(F.array(opened, closed)).alias("event"))
              .groupBy("site").agg(F.array_sort(F.collect_list("event")).alias("events")))
    swept = F.expr("""
        aggregate(events,
          named_struct('stack', slice(events, 1, 0), 'found', slice(array(named_struct('key', events[0].key, 'active', events[0])), 1, 0)),
          (state, e) -> named_struct(
            'stack', if(e.opens = 1, array_append(state.stack, e), slice(state.stack, 1, size(state.stack) - 1)),
            'found', array_append(state.found, named_struct('key', e.key, 'active',
                       if(e.opens = 1, e, get(state.stack, size(state.stack) - 2))))),
          state -> state.found)""")
    return (events.select("site", F.explode(swept).alias("b"))
            .select("site", F.col("b.key").alias("key"),
                    F.struct(F.col("b.active.size").alias("size"), F.col("b.active.rule").alias("rule"),
                             F.col("b.active.verdict").alias("verdict")).alias("active")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each row's ``url``.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if
    the URL's path starts with the rule's; the one with the longest host and path
    text wins, the longer host of two equally long ones. ``rule`` is that text, or
    null, and then ``verdict`` is ``default``. Of rules with equal host and path the
    greatest verdict counts (block before allow). A null URL or one without :// has
    an empty host and path. Columns of ``pages`` named like new ones are replaced.
    """
    rules = (rules.filter("host is not null and verdict is not null")
             .groupBy(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
             .agg(F.max("verdict").alias("verdict"))
             .select(_reversed("host").alias("site"), "path", F.concat("host", "path").alias("rule"), "verdict",
                     F.struct(F.length(F.concat("host", "path")).alias("whole"), F.length("host").alias("host")).alias("size"),
                     F.size(F.split("host", r"\.")).alias("labels")))
    deepest = rules.agg(F.max("labels")).first()[0] or 0
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    named = pages.select(*[pages[f"`{c}`"] for c in others], url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path"))
    distinct = named.groupBy("host", "path").agg(F.lit(0).alias("slice")).withColumn(
        "slice", F.pmod(F.xxhash64("host", "path"), F.lit(SLICES)).cast("int"))
    # Every parent domain that a rule could name: the last 1, 2, ... labels of the host.
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.lit(deepest), F.size(labels)))),
                          lambda n: F.array_join(F.reverse(F.slice(labels, -n, n)), "."))
    keys = distinct.select("slice", "host", "path", F.explode(parents).alias("site"), F.encode("path", "UTF-8").alias("key"))
    bounds = _boundaries(rules).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    swept = Window.partitionBy("site", "slice").orderBy("key", "is_url")
    active = F.last("active", ignorenulls=True).over(swept.rowsBetween(Window.unboundedPreceding, 0))
    best = (keys.withColumn("is_url", F.lit(1)).unionByName(bounds.withColumn("is_url", F.lit(0)), allowMissingColumns=True)
            .withColumn("active", active).filter("is_url = 1 and active.rule is not null")
            .groupBy("host", "path").agg(F.max("active").alias("active")))
    return (named.join(best, ["host", "path"], "left")
            .select(*[F.col(f"`{c}`") for c in others], "host", "path", F.col("active.rule").alias("rule"),
                    F.coalesce("active.verdict", F.lit(default)).alias("verdict")))
