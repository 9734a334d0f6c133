"""Expiring bans, so that accounts that stop offending or are reassigned are not blocked permanently."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY
from shoptrail.params import InvalidParameters, Period
from shoptrail.plans.abuse import BAN_THRESHOLD
from shoptrail.plans.ads import USER_AD_KEYS
from shoptrail.sinks.batch_tables import OPENING_BATCH
from shoptrail.streaming.bans import (
    BanningJob,
    find_first_offences,
    count_clicks_by_slot,
)
from shoptrail.streaming.base import StreamClock
from shoptrail.workspace import ScratchSpace, cached

_BAN_COLUMNS = ["user_id", "banned_batch", "expires_at"]


class ExpiringBans(BanningJob):
    """Bans users for ``ban_seconds`` on reaching ``threshold`` clicks on one ad in a day, and again if they reoffend.

    Counters never reset. ``history`` stores every ban, and ``blacklist`` stores those active at the latest slot. Bans
    imported from an existing blacklist expire at ``opening_expiry``, a UTC timestamp like ``2024-01-23 12:00:00``.
    """

    in_force = f"({BanningJob.in_force}) AND slot < expires_at"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        threshold: int = BAN_THRESHOLD,
        ban_seconds: int = 2 * DAY,
        opening_expiry: str | None = None,
        accept_late: bool = False,
    ):
        if ban_seconds < 1:
            raise InvalidParameters("a ban must last at least a second")
        super().__init__(spark, location, threshold, accept_late=accept_late)
        self.ban_seconds = ban_seconds
        self.opening_expiry = Period(opening_expiry).first_second
        self.clock = StreamClock(self)
        schema = "user_id string, banned_batch timestamp, expires_at timestamp"
        keys = ["user_id", "expires_at"]
        self.history = self.keyed_table(
            "history", f"{schema}, dropped_clicks bigint", keys, order=["user_id"]
        )
        self.blacklist = self.keyed_table("blacklist", schema, keys)

    def open(self, blacklist: DataFrame, counters: DataFrame) -> None:
        """Bootstrap state from an existing blacklist and its counters. No-op if the job already has state."""
        if self.opening_expiry is None:
            raise InvalidParameters("say when the opening bans expire")
        if self.counters.last_batch() is not None:
            return
        expiry = f"timestamp_seconds({self.opening_expiry}) AS expires_at"
        bans = blacklist.selectExpr(
            "user_id", "NULL AS banned_batch", expiry, "0 AS dropped_clicks"
        )
        self.history.write(bans, OPENING_BATCH)
        self.blacklist.write(bans, OPENING_BATCH)
        self.opening_counters.open(counters)

    def process_records(self, records: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, advance the stream clock and update the blacklist.

        Malformed records also advance the clock, and bans expire whether or not the user clicks again.
        """
        with cached(count_clicks_by_slot(self.transform(records))) as counts:
            super().process_records(records, batch_id)
            slots = counts.select("slot").union(
                self.quarantine.written_by(batch_id).select(self.slot())
            )
            stream_time = self.clock.advance(slots, "unix_seconds(slot)", batch_id)
        is_expired = F.col("expires_at") <= F.timestamp_seconds(
            F.lit(stream_time).cast("long")
        )
        expired_bans = self.blacklist.read(before=batch_id).filter(is_expired)
        self.blacklist.write(
            self.history.written_by(batch_id).filter(~is_expired),
            batch_id,
            removed=expired_bans,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Already cached by process_records, which also uses these counts to advance the clock.
        counts = count_clicks_by_slot(batch_df)
        with ScratchSpace() as scratch:
            slots = self.with_counters(counts, counts, batch_id, scratch)
            bans = scratch.keep(
                self.history.matching(counts, ["user_id"], before=batch_id).select(
                    _BAN_COLUMNS
                )
            )
            bans = self._with_new_bans(
                bans, scratch.keep(self._suspects(slots)), scratch, batch_id
            )
            self.count(self.accepted(slots, bans), batch_id)

            dropped_clicks = F.expr(
                f"sum(if({self.in_force}, clicks, 0)) AS dropped_clicks"
            )
            total_dropped = F.sum("dropped_clicks").alias("dropped_clicks")
            updates = (
                bans.join(counts, "user_id").groupBy(_BAN_COLUMNS).agg(dropped_clicks)
            )
            self.history.merge(
                updates,
                lambda df: df.groupBy(_BAN_COLUMNS).agg(total_dropped),
                batch_id,
            )

    def _suspects(self, slots: DataFrame) -> DataFrame:
        """Return slots whose counter would reach the threshold with no clicks dropped. Only these can trigger a ban."""
        window = Window.partitionBy(*USER_AD_KEYS)
        reaches_threshold = F.max("count_before").over(
            window
        ) >= self.threshold - F.sum("clicks").over(window)
        return (
            slots.withColumn("reaches", reaches_threshold)
            .filter("reaches")
            .select(*USER_AD_KEYS, "slot", "clicks", "count_before")
        )

    def _with_new_bans(
        self, bans: DataFrame, slots: DataFrame, scratch: ScratchSpace, batch_id: int
    ) -> DataFrame:
        """Return ``bans`` plus the bans triggered by this batch.

        Each iteration finds every user's next ban, so a batch takes about one iteration per ban duration it spans.
        """
        expiry = F.timestamp_seconds(F.unix_seconds("banned_batch") + self.ban_seconds)
        # Earlier batches accepted no clicks after their stream time, so an offence at or after it is in order.
        previous_stream_time = F.lit(self.clock.now(before=batch_id)).cast("long")
        is_on_time = F.coalesce(
            F.unix_seconds("banned_batch") >= previous_stream_time, F.lit(False)
        )
        while True:
            ban_keys = bans.selectExpr("user_id", "banned_batch AS slot")
            offences = self.offences(self.accepted(slots, bans)).join(
                ban_keys, ban_keys.columns, "left_anti"
            )
            with cached(find_first_offences(offences)) as candidates:
                in_order_bans = candidates.filter(is_on_time).unionByName(
                    self.in_order(candidates.filter(~is_on_time), batch_id)
                )
                new_bans = in_order_bans.join(bans, candidates.columns, "left_anti")
                new_bans = scratch.keep(new_bans.withColumn("expires_at", expiry))
            if new_bans.isEmpty():
                return bans
            bans = bans.unionByName(new_bans)

    def result(self) -> DataFrame:
        """Return all bans, including expired ones. ``banned_batch`` is null for imported bans."""
        return self.history.read()
