"""Ordered-in-time operations per key that stay parallel under key skew.

A window partitioned by an entity key sends every row of the key to one task.
When one entity (a chronic case, a campus permit, an apartment complex) holds
a large share of all rows, that task becomes the whole job. These helpers
split the work of such a key in two levels instead:

1. rows are windowed per (key, day), which spreads a hot key over its days;
2. a small per-(key, day) summary carries information across days with a
   window over days, whose size is bounded by the calendar span, not by the
   number of rows.

This is the classic two-level prefix computation, written with ordinary
DataFrame aggregates, joins and windows. Most keys have few rows, about one a
day, and a summary as large as the rows themselves. Only the keys of
``busy_keys`` are therefore split by day; the others need one window per key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: A key with more rows than this is ordered day by day, in many tasks; the rows
#: of any other key are put in order by one task.
BUSY_ROWS = 10_000

#: Most keys that are ordered day by day, so that their list stays small however
#: large the tables are. A key beyond them has less than 1 / MOST_BUSY of all rows.
MOST_BUSY = 10_000


def busy_keys(rows: DataFrame, key: str, ts: str) -> DataFrame:
    """The keys with the most rows, each with _busy = true."""
    busy = rows.groupBy(key).agg(F.count(ts).alias("_rows")).filter(F.col("_rows") > BUSY_ROWS)
    # Ties go to the smaller key, so that every use of the result has the same keys.
    return busy.orderBy(F.desc("_rows"), key).limit(MOST_BUSY).select(key, F.lit(True).alias("_busy"))


def next_time(df: DataFrame, key: str, ts: str, out: str = "next_ts") -> DataFrame:
    """Add ``out``: the smallest ``ts`` of the same key strictly greater than
    the row's own ``ts`` (NULL for the key's latest time). Rows without a key
    or time are left out. Rows sharing a time share the same successor."""
    rows = df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
    rows = rows.join(F.broadcast(busy_keys(rows, key, ts)), key, "left")
    rows = rows.withColumn("_day", F.when(F.col("_busy"), F.to_date(ts)))

    # Latest first, the row before the first of several at one time is their successor.
    latest_first = Window.partitionBy(key, "_day").orderBy(F.desc(ts))
    rows = rows.withColumn("_above", F.lag(ts).over(latest_first))
    later = F.min(F.when(F.col("_above") > F.col(ts), F.col("_above"))).over(latest_first)

    # The last times of a busy key's day are followed by the first of its next day.
    firsts = rows.filter("_busy").groupBy(key, "_day").agg(F.min(ts).alias("_first"))
    next_day = F.lead("_first").over(Window.partitionBy(key).orderBy("_day"))
    firsts = firsts.select(key, "_day", next_day.alias("_next_day_first"))
    return rows.withColumn("_later", later).join(firsts, [key, "_day"], "left").select(
        *df.columns, F.coalesce("_later", "_next_day_first").alias(out)
    )


def trailing_count_and_last(
    events: DataFrame,
    probes: DataFrame,
    key: str,
    event_ts: str,
    event_tag: str,
    probe_id: str,
    probe_ts: str,
    lookback_seconds: int = 0,
    lookback_years: int = 0,
    include_probe_time: bool = True,
    keep_zero: bool = True,
) -> DataFrame:
    """For each probe (key, probe_ts), count the events of the same key with
    probe_ts - lookback <= event_ts <= probe_ts (inclusive bounds), and
    return the tag and time of the latest such event (ties to the greatest
    tag). The lookback is so many calendar years (29 February becomes 28
    February) and seconds. Without ``include_probe_time``, events at the very
    time of the probe don't count.

    Result columns: probe_id, the key, n_events, last_tag, last_ts; one row
    per probe with a non-NULL key and time, or without ``keep_zero`` only per
    probe that has events.

    No event-probe pairs are formed. A probe's count is the number of events
    before the end of its window less those before the start. Both are running
    counts over events and window bounds in order of time. Those of busy keys
    are split per day and stitched across days with per-day totals.
    """
    years = F.make_ym_interval(F.lit(int(lookback_years)))
    seconds = F.make_dt_interval(secs=F.lit(int(lookback_seconds)))
    start = F.col(probe_ts) - years - seconds
    # The first instant after the window.
    end = F.col(probe_ts) + F.lit(_dt.timedelta(microseconds=1 if include_probe_time else 0))
    no_tag = F.lit(None).cast(events.schema[event_tag].dataType)
    no_probe = F.lit(None).cast(probes.schema[probe_id].dataType)

    def moment(sign: int, ts: Column, tag: Column, probe: Column) -> Column:
        return F.struct(F.lit(sign).alias("_sign"), ts.alias("_t"), tag.alias("_tag"), probe.alias("_pid"))

    event = moment(0, F.col(event_ts), F.col(event_tag), no_probe)
    bounds = [moment(1, end, no_tag, F.col(probe_id)), moment(-1, start, no_tag, F.col(probe_id))]
    times = events.select(F.col(key).alias("_k"), F.col(event_ts).alias("_t"))
    if events is not probes:
        times = times.unionByName(probes.select(F.col(key).alias("_k"), F.col(probe_ts).alias("_t")))
    busy = F.broadcast(busy_keys(times, "_k", "_t"))

    def moments(df: DataFrame, *rows: Column) -> DataFrame:
        return df.withColumn("_k", F.col(key)).join(busy, "_k", "left").select("_k", "_busy", F.inline(F.array(*rows)))

    if events is probes:  # one table: computed only once
        stream = moments(events, event, *bounds)
    else:
        stream = moments(events, event).unionByName(moments(probes, *bounds))
    stream = stream.filter("_k is not null and _t is not null")
    stream = stream.withColumn("_day", F.when(F.col("_busy"), F.to_date("_t")))
    is_ev = F.col("_sign") == 0
    count, last = F.count_if(is_ev), F.max(F.when(is_ev, F.struct("_t", "_tag")))

    # Level 1: running count and latest event within the key, or within (key,
    # day) if it is busy. Bounds sort before the events of the same instant.
    w_in = (
        Window.partitionBy("_k", "_day").orderBy("_t", is_ev).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    at_bounds = stream.withColumns({"_run": count.over(w_in), "_last_in_day": last.over(w_in)}).filter(~is_ev)

    # Level 2: events and latest event of all earlier days of a busy key. The
    # per-day totals are partially aggregated before their shuffle, so this
    # branch moves one small row per (key, day) and task, not the stream. Days
    # without earlier events have nothing to add and don't go to the join.
    w_days = Window.partitionBy("_k").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = stream.filter("_busy").groupBy("_k", "_day").agg(count.alias("_day_events"), last.alias("_day_last")).select(
        "_k",
        "_day",
        F.sum("_day_events").over(w_days).alias("_before"),
        F.max("_day_last").over(w_days).alias("_last_before"),
    ).filter("_before > 0")
    counted = at_bounds.join(days, ["_k", "_day"], "left").select(
        "_pid",
        "_k",
        "_sign",
        (F.coalesce("_before", F.lit(0)) + F.col("_run")).alias("_cum"),
        F.when(F.col("_sign") == 1, F.coalesce("_last_in_day", "_last_before")).alias("_last"),
    )
    # A bound without events before it changes no count; the end of the window
    # then only keeps its probe in the result.
    needed = (F.col("_cum") > 0) | (F.col("_sign") == 1) if keep_zero else F.col("_cum") > 0
    res = counted.filter(needed).groupBy("_pid").agg(
        F.first("_k").alias("_key"),
        F.sum(F.col("_cum") * F.col("_sign")).alias("n_events"),
        F.max("_last").alias("_last"),
    )
    if not keep_zero:
        res = res.filter("n_events > 0")
    return res.select(
        F.col("_pid").alias(probe_id),
        F.col("_key").alias(key),
        F.col("n_events").cast("long").alias("n_events"),
        F.when(F.col("n_events") > 0, F.col("_last._tag")).alias("last_tag"),
        F.when(F.col("n_events") > 0, F.col("_last._t")).alias("last_ts"),
    )


def running_total(steps: DataFrame, key: str, ts: str, amount: str) -> DataFrame:
    """Per key and time, the sum of ``amount`` of all rows up to that time.

    Result columns: the key, from_time, to_time (the key's next time, NULL for
    its last) and total. Times at which the amounts cancel out have no row. A
    NULL key is a key like any other."""
    moments = steps.groupBy(F.struct(F.col(key).alias("key")).alias("_k"), F.col(ts).alias("_t")).agg(
        F.sum(amount).alias("_n")
    ).filter("_n != 0").withColumn("_day", F.to_date("_t"))
    w_day = Window.partitionBy("_k", "_day").orderBy("_t")
    within = moments.withColumns({"_run": F.sum("_n").over(w_day), "_next": F.lead("_t").over(w_day)})
    w_days = Window.partitionBy("_k").orderBy("_day")
    days = moments.groupBy("_k", "_day").agg(F.sum("_n").alias("_n"), F.min("_t").alias("_first")).select(
        F.col("_k").alias("_key"),
        F.col("_day").alias("_date"),
        (F.sum("_n").over(w_days) - F.col("_n")).alias("_before"),
        F.lead("_first").over(w_days).alias("_next_day"),
    )
    return within.join(days, F.col("_k").eqNullSafe(F.col("_key")) & (F.col("_day") == F.col("_date"))).select(
        F.col("_k.key").alias(key),
        F.col("_t").alias("from_time"),
        F.coalesce("_next", "_next_day").alias("to_time"),
        (F.col("_before") + F.col("_run")).alias("total"),
    )


def surrounding(df: DataFrame, key: str, ts: str, values: dict[str, Column]) -> DataFrame:
    """For each struct column in ``values``, add <name>_before and <name>_after:
    (time, value) of the nearest row of the same key with a non-NULL value at
    or before, and at or after, the row's own time. Of several at one time the
    smallest value counts. Key and time must be non-NULL, and the fields of the
    values numbers.

    Rows at the same time see each other, so a value also sees itself."""
    df = df.withColumn("_day", F.to_date(ts))
    # Of equal times the latest is to be the smallest value: order by negated fields.
    added, per_day, over_days, result = {}, [], [], {}
    up = Window.partitionBy(key, "_day").orderBy(ts)
    down = Window.partitionBy(key, "_day").orderBy(F.desc(ts))
    days_up = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days_down = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    for name, value in values.items():
        fields = df.select(value.alias("v")).schema["v"].dataType.fieldNames()
        negated = F.struct(*[(-value[f]).alias(f) for f in fields])
        late = F.when(value.isNotNull(), F.struct(F.col(ts).alias("ts"), negated.alias("v")))
        early = F.when(value.isNotNull(), F.struct(F.col(ts).alias("ts"), value.alias("v")))
        added |= {f"_{name}_b": F.max(late).over(up), f"_{name}_a": F.min(early).over(down)}
        per_day += [F.max(late).alias(f"_{name}_late"), F.min(early).alias(f"_{name}_early")]
        over_days += [
            F.max(f"_{name}_late").over(days_up).alias(f"_{name}_past"),
            F.min(f"_{name}_early").over(days_down).alias(f"_{name}_future"),
        ]
        before = F.coalesce(f"_{name}_b", f"_{name}_past")
        after = F.coalesce(f"_{name}_a", f"_{name}_future")
        result |= {
            f"{name}_before": F.when(
                before.isNotNull(),
                F.struct(before["ts"].alias("ts"), *[(-before["v"][f]).alias(f) for f in fields]),
            ),
            f"{name}_after": F.when(
                after.isNotNull(), F.struct(after["ts"].alias("ts"), *[after["v"][f].alias(f) for f in fields])
            ),
        }
    days = df.groupBy(key, "_day").agg(*per_day).select(key, "_day", *over_days)
    columns = [c for c in df.columns if c != "_day"]
    return df.withColumns(added).join(days, [key, "_day"]).select(*columns, *[c.alias(n) for n, c in result.items()])
