"""Order requests from the ledger, and lookups and amendments against books."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.levels import direction_sign

#: The order status that tells a rejection.
REJECTED = 5


def order_intents(events: DataFrame, settings: DataFrame) -> DataFrame:
    """One market order request per fill: side d on entry, -d on exits.

    ``intent_id`` is a hash of (config_id, session_date, event_no), so the same
    event always yields the same id.
    """
    ev = events.where((F.col("lots") > 0) & (F.col("stage") != "expired_stoptime"))
    j = ev.join(settings.select("config_id", "product_type"), "config_id", "left")
    d = direction_sign()
    return j.select(
        F.sha2(F.concat_ws("|", "config_id", F.col("session_date").cast("string"), F.col("event_no").cast("string")), 256)
        .alias("intent_id"),
        "config_id", "session_date", "event_no", "symbol", F.col("lots").alias("qty"),
        F.lit(2).alias("order_type"),
        F.when(F.col("stage") == "in_position", d).otherwise(-d).alias("side"),
        F.when(F.col("product_type") == "positional", F.lit("MARGIN")).otherwise(F.lit("INTRADAY")).alias("product_type"),
        F.lit(0.0).alias("limit_price"), F.lit("DAY").alias("validity"),
    )


def _latest_snapshot_at(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each request (seq, at), the snapshot with the largest taken_at <= at,
    ties to the larger snapshot_id.

    The as-of search runs per hour bucket: requests and snapshots of the same
    hour share one sorted window partition, so no task holds more than an
    hour of activity. A request with no snapshot earlier in its hour falls
    back to the last snapshot of an earlier hour, read from a summary with
    one row per hour that has snapshots or requests (its running maximum is
    the only unpartitioned step, and it grows with the calendar, not with
    the data).
    """
    hour = F.date_trunc("hour", "t").cast("timestamp_ntz")
    snap = snapshots.select("snapshot_id", F.col("taken_at").alias("t"))
    found_type = "struct<t:timestamp_ntz,snapshot_id:bigint>"
    line = snap.select(
        hour.alias("hour"), "t", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("seq"),
        F.struct("t", "snapshot_id").alias("s"),
    ).unionByName(
        requests.select(F.col("at").alias("t"), "seq").select(
            hour.alias("hour"), "t", F.lit(1).alias("kind"), "seq", F.lit(None).cast(found_type).alias("s"),
        )
    )
    w = Window.partitionBy("hour").orderBy("t", "kind", F.col("s.snapshot_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_hour = line.withColumn("found", F.last("s", ignorenulls=True).over(w)).where("kind = 1")
    per_hour = (
        snap.groupBy(hour.alias("hour")).agg(F.max(F.struct("t", "snapshot_id")).alias("last"))
        .unionByName(same_hour.select("hour").distinct().withColumn("last", F.lit(None).cast(found_type)))
        .groupBy("hour").agg(F.max("last").alias("last"))
    )
    secs = F.unix_micros(F.col("hour").cast("timestamp")) / 1_000_000
    earlier = Window.orderBy(secs.cast("long")).rangeBetween(Window.unboundedPreceding, -1)
    carried = per_hour.select("hour", F.max("last").over(earlier).alias("carried"))
    return same_hour.join(carried, "hour", "left").select(
        "seq", F.coalesce(F.col("found.snapshot_id"), F.col("carried.snapshot_id")).alias("snapshot_id")
    )


def order_lookup(changes: DataFrame, snapshots: DataFrame, entries: DataFrame) -> DataFrame:
    """For each change request, the entry it names in the latest orders book
    taken by then: smallest book position whose id or alt_id equals order_id.

    ``snapshots``: (snapshot_id, taken_at) of every orders book, empty ones
    included; ``entries``: their entries with book positions.
    """
    orders = entries.where(F.col("book") == "orders")
    at = _latest_snapshot_at(changes.select("seq", F.col("changed_at").alias("at")), snapshots)
    keyed = orders.select(
        F.col("snapshot_id").alias("m_snapshot_id"), "book_pos", "id", "alt_id", "status",
        F.explode(F.array_distinct(F.array("id", "alt_id"))).alias("match_id"),
    ).where(F.col("match_id").isNotNull())
    req = changes.select("seq", "order_id").join(at, "seq", "left")
    cond = (F.col("snapshot_id") == F.col("m_snapshot_id")) & (F.col("order_id") == F.col("match_id"))
    matched = req.join(keyed, cond, "left").groupBy("seq", "order_id").agg(
        F.min_by(F.struct("m_snapshot_id", "book_pos", "id", "alt_id", "status"), "book_pos").alias("m")
    )
    return matched.select(
        "seq", "order_id", F.col("m.m_snapshot_id").alias("snapshot_id"), F.col("m.book_pos").alias("book_pos"),
        F.col("m.id").alias("found_id"), F.col("m.alt_id").alias("found_alt_id"), F.col("m.status").alias("status"),
    )


def latest_orders(entries: DataFrame, fields: list[str]) -> DataFrame:
    """Each order once, by id, with its ``fields`` as the latest snapshot that lists it shows them."""
    latest = F.struct("taken_at", "snapshot_id", (-F.col("book_pos")).alias("neg_pos"))
    orders = entries.where("book = 'orders' AND id IS NOT NULL")
    return orders.groupBy("id").agg(F.max_by(F.struct(*fields), latest).alias("b")).select("id", "b.*")


def reconcile_orders(intents: DataFrame, entries: DataFrame) -> DataFrame:
    """Quantities asked for and quantities that accounts placed, filled and
    rejected, per symbol, date and side.

    ``intents``: order requests with the ``ts`` of their trade event.
    ``entries``: order book entries; an order seen in many snapshots counts
    once. Both sides are summed under one grouping, so a key found in only one
    of them has zeros for the other.
    """
    amounts = ["asked_qty", "placed_qty", "filled_qty", "rejected_qty"]
    asked = intents.select("symbol", F.to_date("ts").alias("date"), "side", F.col("qty").alias("asked_qty"))
    orders = latest_orders(entries, ["symbol", "side", "qty", "filled_qty", "status", "placed_at"])
    done = orders.dropna(subset=["symbol", "side", "placed_at"]).select(
        "symbol", F.to_date("placed_at").alias("date"), "side", F.col("qty").alias("placed_qty"), "filled_qty",
        F.when(F.col("status") == REJECTED, F.col("qty")).alias("rejected_qty"),
    )
    total = asked.unionByName(done, allowMissingColumns=True).groupBy("symbol", "date", "side").agg(
        *[F.coalesce(F.sum(a), F.lit(0)).cast("long").alias(a) for a in amounts]
    )
    return total.withColumn("missing_qty", F.col("asked_qty") - F.col("filled_qty"))


def order_amendments(changes: DataFrame, entries: DataFrame) -> DataFrame:
    """Each ordered id's type, limit price and quantity after applying changes:
    per field, the non-null value of the latest change (by seq), else the value
    in the latest snapshot listing the order."""
    fields = ["order_type", "limit_price", "qty"]
    base = latest_orders(entries, fields)
    latest = changes.groupBy(F.col("order_id").alias("id")).agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"c_{f}") for f in fields]
    )
    j = base.join(latest, "id", "left")
    return j.select(
        "id",
        *[F.coalesce(F.col(f"c_{f}"), F.col(f)).alias(f) for f in fields],
        F.coalesce(F.col("c_order_type").isNotNull() | F.col("c_limit_price").isNotNull() | F.col("c_qty").isNotNull(), F.lit(False)).alias("changed"),
    )
