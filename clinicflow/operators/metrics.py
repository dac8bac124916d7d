"""Running booking totals and anchored hourly booking rates, in batch.

For every kept event, in arrival (``seq``) order:

- ``now`` is the largest clock, in epoch milliseconds, over all messages up
  to this one (valid or not), so a late message counts at arrival time;
- the running total counts kept events so far and never resets;
- the first event anchors a window at its ``now``; the first event whose
  ``now`` exceeds the anchor by more than one hour anchors the next one;
- the window count counts the window's events so far, and the rate is that
  count over the elapsed hours, floored at a thousandth of an hour.

``now`` and the running total come from one block-wise prefix scan
(``clinicflow.functions.numbering``), and the windows' anchors from
``clinicflow.operators.anchors``.  An event finds its anchor by an equi-join on
the clock hour, as the anchor lies in its hour or the hour before.  Because a
window's events are consecutive in seq order, its count so far is the running
total minus the total before its first event.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow import config
from clinicflow.functions import times as ft
from clinicflow.functions.numbering import Blocks, block_counts, blocks_for, prefix_scan
from clinicflow.operators.anchors import anchor_chain
from clinicflow.operators.events import classify_events

H = config.HOUR_MS


@dataclass(frozen=True)
class EventStats:
    """Sizes of the event table that plan the distributed steps."""

    blocks: Blocks
    max_ms: int | None


def event_stats(
    messages: DataFrame,
    rows_per_block: int = config.ROWS_PER_BLOCK,
    max_blocks: int = config.MAX_BLOCKS,
) -> EventStats:
    """One aggregate row over the messages: what plans the blocks, and the largest clock."""
    ms = ft.epoch_ms(F.col("clock"))
    row = messages.agg(*block_counts("seq", rows_per_block), F.max(ms).alias("max_ms")).first()
    return EventStats(blocks_for(row, rows_per_block, max_blocks), row["max_ms"])


def clocked_events(messages: DataFrame, stats: EventStats, extra: Sequence[str] = ()) -> DataFrame:
    """Kept events with ``now``: the running largest clock (ms) over all messages.

    Columns: seq, now, total_events (kept events so far, all keys together)
    and the ``extra`` parsed columns (e.g. doctor_id).  One block-wise scan
    gives both running values.  It reads its input twice, so what it needs of
    the messages is written first and their text is parsed once.
    """
    narrow = classify_events(messages).select("seq", "clock", "reason", *extra)
    return with_running_clock(config.cut_lineage(narrow), stats, extra)


def with_running_clock(classified: DataFrame, stats: EventStats, extra: Sequence[str] = ()) -> DataFrame:
    """``clocked_events`` from messages that ``classify_events`` has parsed."""
    c = classified.select(
        "seq",
        ft.epoch_ms(F.col("clock")).alias("ms"),
        F.col("reason").isNull().alias("kept"),
        *extra,
    )
    scanned = prefix_scan(
        c, "seq", stats.blocks, counts={"total_events": F.col("kept")}, maxima={"now": F.col("ms")}
    )
    return scanned.where("kept").select("seq", "now", "total_events", *extra)


def assign_windows(events: DataFrame, anchors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach ``window_start`` to each event (keys, seq, now).

    An event's anchor is the latest anchor not after its ``now``; it lies in
    the event's clock hour or the one before, so an equi-join on the hour
    finds it.
    """
    keys = list(keys)
    hb = F.floor(F.col("a") / F.lit(H)).cast("bigint")
    cur = anchors.select(*keys, hb.alias("hb"), F.col("a").alias("cur"), F.lit(None).cast("bigint").alias("prev"))
    prev = anchors.select(*keys, (hb + 1).alias("hb"), F.lit(None).cast("bigint").alias("cur"), F.col("a").alias("prev"))
    by_hour = cur.unionByName(prev).groupBy(*keys, "hb").agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    ev = events.withColumn("hb", F.floor(F.col("now") / F.lit(H)).cast("bigint"))
    joined = ev.join(by_hour, [*keys, "hb"])
    start = F.when(F.col("cur").isNotNull() & (F.col("cur") <= F.col("now")), F.col("cur")).otherwise(F.col("prev"))
    return joined.withColumn("window_start", start).drop("hb", "cur", "prev")


def rate(window_count: Column, now: Column, window_start: Column) -> Column:
    """Window count per elapsed hour, elapsed time floored at a thousandth of an hour."""
    hours = (now - window_start).cast("double") / F.lit(float(H))
    return window_count.cast("double") / F.greatest(F.lit(config.RATE_FLOOR_HOURS), hours)


def metrics_rows(
    events: DataFrame,
    stats: EventStats,
    keys: Sequence[str] = (),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Metrics rows for kept events (keys, seq, now).

    Columns: keys, seq, total_events, window_start, window_end, window_count,
    avg_per_hour.  ``earlier`` holds the last metrics row of each key before
    these events (keys, total_events, window_start, window_count): totals go on
    from there, and so does the window that it leaves open.
    """
    keys = list(keys)
    # The kept events feed the anchor search, the window assignment and the
    # totals; writing them once keeps the parse and clock scan from running
    # for each of those steps.
    events = config.cut_lineage(events)
    times = events.select(*keys, "now")
    if earlier is not None:
        # The chain starts at the open window, so the next one opens where it ends.
        times = times.unionByName(earlier.select(*keys, F.col("window_start").alias("now")))
    windowed = assign_windows(events, config.cut_lineage(anchor_chain(times, keys)), keys)
    if keys or "total_events" not in windowed.columns:
        totals = prefix_scan(windowed.drop("total_events"), "seq", stats.blocks, keys,
                             counts={"total_events": F.lit(True)})
    else:
        totals = windowed
    # A window's events are consecutive in seq order, so its count so far is
    # the running total minus the total before the window's first event.
    firsts = totals.groupBy(*keys, "window_start").agg(F.min("total_events").alias("first_total"))
    count = F.col("total_events") - F.col("first_total") + F.lit(1)
    total = F.col("total_events")
    if earlier is not None:
        before = earlier.select(
            *keys,
            F.col("total_events").alias("total_before"),
            F.col("window_start").alias("open_start"),
            F.col("window_count").alias("open_count"),
        )
        firsts = firsts.join(before, keys, "left") if keys else firsts.join(F.broadcast(before), how="left")
        count += F.when(F.col("window_start") == F.col("open_start"), F.col("open_count")).otherwise(F.lit(0))
        total += F.coalesce("total_before", F.lit(0))
    counted = totals.join(firsts, [*keys, "window_start"]).withColumns({"window_count": count, "total_events": total})
    return counted.select(
        *keys,
        "seq",
        "total_events",
        "window_start",
        F.col("now").alias("window_end"),
        "window_count",
        rate(F.col("window_count"), F.col("now"), F.col("window_start")).alias("avg_per_hour"),
    )


def booking_metrics(messages: DataFrame, stats: EventStats | None = None) -> DataFrame:
    """Running total and anchored hourly rate for every kept event."""
    stats = stats or event_stats(messages)
    events = clocked_events(messages, stats)
    return metrics_rows(events, stats, ())


def doctor_booking_metrics(messages: DataFrame, stats: EventStats | None = None) -> DataFrame:
    """The same metrics computed independently within each doctor id.

    ``now`` stays the running largest clock over all messages; totals,
    anchors and window counts are per doctor, so each doctor's chain is
    computed in parallel with the others.
    """
    stats = stats or event_stats(messages)
    events = clocked_events(messages, stats, extra=["doctor_id"])
    m = metrics_rows(events, stats, ["doctor_id"])
    return m.select("seq", "doctor_id", "total_events", "window_start", "window_end", "window_count", "avg_per_hour")


def running_total(messages: DataFrame, stats: EventStats | None = None) -> DataFrame:
    """Cumulative count of kept events at each kept event, in seq order."""
    stats = stats or event_stats(messages)
    c = classify_events(messages).select("seq", F.col("reason").isNull().alias("kept"))
    scanned = prefix_scan(config.cut_lineage(c), "seq", stats.blocks, counts={"total_events": F.col("kept")})
    return scanned.where("kept").select("seq", "total_events")


def anchored_windows(metrics: DataFrame) -> DataFrame:
    """One row per window of metrics rows: anchor, last now, events, seq range."""
    return metrics.groupBy("window_start").agg(
        F.max("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("events"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def hourly_rate(metrics: DataFrame) -> DataFrame:
    """Per kept event: its window, count so far and hourly rate."""
    return metrics.select("seq", "window_start", "window_count", "avg_per_hour")


def metrics_messages(metrics: DataFrame) -> DataFrame:
    """Each metrics row as the JSON message the portal consumes.

    The emit time equals the window end so that replays give the same text.
    """
    return metrics.select("seq", message_text().alias("value"))


def message_text() -> Column:
    """JSON text of the metrics message of a metrics row."""
    body = F.struct(
        F.lit(config.METRIC_TYPE).alias("metricType"),
        F.col("total_events").alias("totalEventsCreated"),
        F.col("avg_per_hour").alias("avgAppointmentsPerHour"),
        F.col("window_start").alias("windowStartTime"),
        F.col("window_end").alias("windowEndTime"),
        F.col("window_end").alias("timestamp"),
    )
    return F.to_json(body)
