"""Streaming jobs that ban users who exceed a daily click limit on a single ad."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.ad_lines import counter_field
from shoptrail.functions.columns import sum_columns
from shoptrail.functions.times import time_bucket_start
from shoptrail.params import InvalidParameters
from shoptrail.plans.abuse import BAN_THRESHOLD
from shoptrail.plans.ads import USER_AD_KEYS
from shoptrail.plans.store_layout import USER_COUNTERS_KEY, build_blacklist_entries
from shoptrail.sinks.batch_tables import OPENING_BATCH
from shoptrail.sinks.key_value import KeyValueSink
from shoptrail.streaming.base import ROCKSDB_STATE_SETTINGS, AdJob
from shoptrail.streaming.named_counters import NamedCounters
from shoptrail.streaming.totals import aggregate_daily_clicks
from shoptrail.workspace import ScratchSpace, cached

_OUT_OF_ORDER_MESSAGE = "late clicks may change a ban; feed the batches in order of arrival, or accept late clicks"


class BanningJob(AdJob):
    """Base class for banning jobs. Counts clicks per day, user and ad, excluding clicks from banned users.

    A ban takes effect from the next *slot*, an epoch-aligned arrival-time bucket of ``slot_seconds``. Using slots
    instead of micro-batch boundaries produces the same bans whether the job runs live or backfills a week at once.
    Each batch reads only the counters and bans of the users it contains.
    """

    # SQL predicate that is true when a ban applies to the user's clicks in a slot.
    in_force = "banned_batch IS NULL OR banned_batch < slot"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        threshold: int,
        slot_seconds: int = 5,
        accept_late: bool = False,
    ):
        if threshold < 1:
            raise InvalidParameters("the threshold must be at least 1")
        super().__init__(spark, location)
        self.threshold = threshold
        self.slot_seconds = slot_seconds
        self.accept_late = accept_late
        self.opening_counters = NamedCounters(
            spark, f"{self.location}/opening_counters", USER_COUNTERS_KEY, USER_AD_KEYS
        )
        schema = (
            "click_date date, user_id string, ad_id string, accepted_clicks bigint, click_count bigint, "
            "last_slot timestamp"
        )
        self.counters = self.keyed_table(
            "user_counters",
            schema,
            USER_AD_KEYS,
            order=["click_date", "user_id"],
            partitioned=True,
        )

    def slot(self) -> Column:
        """Return the start timestamp of each record's arrival slot."""
        return F.timestamp_seconds(
            time_bucket_start("unix_seconds(received_at)", self.slot_seconds)
        ).alias("slot")

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            super().transform(source).select(*USER_AD_KEYS, "area", "city", self.slot())
        )

    def with_counters(
        self,
        slot_counts: DataFrame,
        lookup_df: DataFrame,
        batch_id: int,
        scratch: ScratchSpace | None = None,
    ) -> DataFrame:
        """Join the output of :func:`count_clicks_by_slot` with each counter's values before this batch.

        ``lookup_df`` supplies the lookup keys: pass the slot counts or their clicks, whichever is cached. If
        ``scratch`` is given, matching counters are materialized there so reusing the result does not repeat the lookups.
        """
        lookup_with_field = lookup_df.withColumn(
            "counter_field", counter_field(*USER_AD_KEYS)
        )
        initial_counters = _expand_counter_keys(
            self.opening_counters.matching(
                lookup_with_field, self.opening_counters.keys
            )
        )
        job_counters = self.counters.matching(lookup_df, USER_AD_KEYS, before=batch_id)
        if scratch:
            initial_counters = scratch.keep(initial_counters)
            job_counters = scratch.keep(job_counters)
        return (
            slot_counts.join(initial_counters, USER_AD_KEYS, "left")
            .join(job_counters, USER_AD_KEYS, "left")
            .selectExpr(
                *slot_counts.columns,
                "last_slot",
                "coalesce(accepted_clicks, 0) AS accepted_before",
                "coalesce(click_count, stored_count, 0) AS count_before",
            )
        )

    def offences(self, slot_counts: DataFrame) -> DataFrame:
        """Filter :meth:`with_counters` output to rows whose running total of all clicks is at least the threshold."""
        running_total = F.col("count_before") + F.sum("clicks").over(
            Window.partitionBy(*USER_AD_KEYS).orderBy("slot")
        )
        return slot_counts.withColumn("counter", running_total).filter(
            F.col("counter") >= self.threshold
        )

    def in_order(self, offences: DataFrame, batch_id: int) -> DataFrame:
        """Return ``offences``, validating that none precedes the same user's clicks accepted in an earlier batch.

        Such clicks should have been dropped, so the batch fails. With ``accept_late``, they remain accepted and
        the ban moves to the user's last accepted slot.
        """
        counters = self.counters.matching(offences, ["user_id"], before=batch_id)
        last_accepted_slots = counters.groupBy("user_id").agg(
            F.max("last_slot").alias("last_slot")
        )
        on_late = (
            F.col("last_slot")
            if self.accept_late
            else F.raise_error(_OUT_OF_ORDER_MESSAGE)
        )
        ban_slot = F.when(
            F.col("last_slot") > F.col("banned_batch"), on_late
        ).otherwise(F.col("banned_batch"))
        return offences.join(last_accepted_slots, "user_id", "left").select(
            "user_id", ban_slot.alias("banned_batch")
        )

    def accepted(self, df: DataFrame, bans: DataFrame) -> DataFrame:
        """Return the rows whose user has no active ban in the row's ``slot``."""
        join_condition = F.expr(f"user_id = banned_user AND ({self.in_force})")
        return df.join(
            bans.withColumnRenamed("user_id", "banned_user"),
            join_condition,
            "left_anti",
        )

    def count(self, accepted_slots: DataFrame, batch_id: int) -> None:
        counters = accepted_slots.groupBy(*USER_AD_KEYS).agg(
            F.expr("max(accepted_before) + sum(clicks) AS accepted_clicks"),
            F.expr("max(count_before) + sum(clicks) AS click_count"),
            F.expr("max(greatest(slot, last_slot)) AS last_slot"),
        )
        self.counters.write(counters, batch_id)

    def user_counters(self) -> DataFrame:
        """Return the counters this job has incremented, with their ``accepted_clicks`` and total ``click_count``."""
        return self.counters.read().drop("last_slot")


def count_clicks_by_slot(clicks: DataFrame) -> DataFrame:
    """Aggregate ``clicks`` to one row per counter key and slot, regardless of a user's click volume.

    The result is repartitioned by counter key so downstream joins, windows and aggregations can reuse the partitioning.
    """
    return (
        clicks.groupBy(*USER_AD_KEYS, "slot")
        .agg(F.count("*").alias("clicks"))
        .repartition(*USER_AD_KEYS)
    )


def _expand_counter_keys(counters: DataFrame) -> DataFrame:
    """Explode each ``<date>_<user>_<ad>`` field into all possible (user, ad) pairs, as both may contain underscores."""
    with_ids = counters.withColumn(
        "ids", F.expr("substr(counter_field, length('yyyy-MM-dd_') + 1)")
    )
    with_part_count = with_ids.withColumn("parts", F.expr("size(split(ids, '_'))"))
    return with_part_count.withColumn(
        "cut", F.expr("explode(sequence(1, parts - 1))")
    ).selectExpr(
        "click_date",
        "substring_index(ids, '_', cut) AS user_id",
        "substring_index(ids, '_', cut - parts) AS ad_id",
        "stored_count",
    )


def find_first_offences(offences: DataFrame) -> DataFrame:
    """Return each user's earliest offending slot as ``banned_batch``.

    All clicks up to that slot are accepted, so there is no need to process slots sequentially.
    """
    return offences.groupBy("user_id").agg(F.min("slot").alias("banned_batch"))


class BanFeedback(BanningJob):
    """Bans users who reach ``threshold`` clicks on one ad in a day, and drops their subsequent clicks.

    If ``sink`` is set, its blacklist is shared: each batch enforces externally added bans and publishes the job's
    new bans and updated counters. Late clicks are counted normally, but the job fails if one could have triggered
    a ban before clicks that were already accepted, unless ``accept_late`` is set.
    """

    # Whether to cache individual clicks, for use in :meth:`after_bans`, instead of slot counts.
    keeps_clicks = False

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        threshold: int = BAN_THRESHOLD,
        slot_seconds: int = 5,
        sink: KeyValueSink | None = None,
        accept_late: bool = False,
    ):
        super().__init__(spark, location, threshold, slot_seconds, accept_late)
        self.sink = sink
        self.blacklist = self.append_table(
            "blacklist", "user_id string, banned_batch timestamp", order=["user_id"]
        )
        self.published = NamedCounters(
            spark,
            f"{self.location}/published_counters",
            USER_COUNTERS_KEY,
            USER_AD_KEYS,
            sink,
        )

    def open(self, blacklist: DataFrame, counters: DataFrame) -> None:
        """Initialize state from an existing blacklist and counters. No-op if the job already has state."""
        if self.counters.last_batch() is not None:
            return
        self.blacklist.write(
            blacklist.withColumn("banned_batch", F.lit(None)), OPENING_BATCH
        )
        self.opening_counters.open(counters)
        if self.sink:
            self.published.open(counters)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if (
            self.sink
            and batch_id
            and self.published.last_batch(before=batch_id) != batch_id - 1
        ):
            raise InvalidParameters(
                "this job has run without a sink, so the counters that it would send are short"
            )
        slot_counts = count_clicks_by_slot(batch_df)
        with (
            cached(batch_df if self.keeps_clicks else slot_counts) as lookup_df,
            cached(
                self.with_counters(slot_counts, lookup_df, batch_id)
            ) as enriched_slots,
            cached(lookup_df.select("user_id").distinct()) as users,
            cached(
                self.blacklist.matching(users, ["user_id"], before=batch_id)
            ) as existing_bans,
            cached(self._listed_among(users)) as shared_bans,
            cached(
                find_first_offences(
                    self.offences(self.accepted(enriched_slots, existing_bans))
                )
            ) as offences,
        ):
            self.blacklist.write(
                self._new_bans(offences, shared_bans, existing_bans, batch_id), batch_id
            )
            new_bans = self.blacklist.written_by(batch_id)
            bans = existing_bans.unionByName(new_bans)
            self.count(self.accepted(enriched_slots, bans), batch_id)
            if self.sink:
                self.sink.put(
                    build_blacklist_entries(new_bans.filter("banned_batch IS NOT NULL"))
                )
                self.published.count(
                    self.accepted(enriched_slots, bans), F.sum("clicks"), batch_id
                )
            self.after_bans(batch_df, bans, batch_id)

    def _listed_among(self, users: DataFrame) -> DataFrame:
        """Return the subset of ``users`` on the shared blacklist."""
        if not self.sink:
            return users.limit(0)
        return self.sink.members_among(build_blacklist_entries(users)).selectExpr(
            "store_field AS user_id"
        )

    def _new_bans(
        self,
        offences: DataFrame,
        shared_bans: DataFrame,
        existing_bans: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return bans for the batch's offenders and externally banned users (null slot), excluding ``existing_bans``."""
        if offences.isEmpty():
            return shared_bans.join(existing_bans, "user_id", "left_anti").withColumn(
                "banned_batch", F.lit(None)
            )
        job_bans = self.in_order(
            offences.join(shared_bans, "user_id", "left_anti"), batch_id
        )
        # Grouping also runs the ordering check for already banned users, since a late click could move their ban.
        bans = job_bans.unionByName(shared_bans, allowMissingColumns=True).withColumn(
            "is_new", F.lit(True)
        )
        bans = bans.unionByName(
            existing_bans.withColumn("is_new", F.lit(False))
        ).groupBy("user_id")
        return bans.agg(
            F.min("banned_batch").alias("banned_batch"),
            F.every("is_new").alias("is_new"),
        ).filter("is_new")

    def after_bans(self, clicks: DataFrame, bans: DataFrame, batch_id: int) -> None:
        """Subclass hook, called with the batch's ``clicks`` and the ``bans`` for its users."""

    def result(self) -> DataFrame:
        """Return the blacklist. ``banned_batch`` is the start of the triggering slot, or null for external bans."""
        return self.blacklist.read()


class AccountedBans(BanFeedback):
    """Bans users who reach the click threshold, and tracks accepted and dropped click counts for every user."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        threshold: int = BAN_THRESHOLD,
        sink: KeyValueSink | None = None,
        accept_late: bool = False,
    ):
        super().__init__(spark, location, threshold, sink=sink, accept_late=accept_late)
        schema = "user_id string, accepted_clicks bigint, dropped_clicks bigint"
        self.accounts = self.keyed_table(
            "accounts", schema, ["user_id"], order=["user_id"]
        )

    def after_bans(self, clicks: DataFrame, bans: DataFrame, batch_id: int) -> None:
        # The slot counts are still cached, so the batch is not read again.
        slot_counts = count_clicks_by_slot(clicks).selectExpr(
            "user_id", "slot", "clicks AS count"
        )
        flagged_slots = slot_counts.join(
            bans.withColumn("is_banned", F.lit(True)), "user_id", "left"
        )
        dropped_expr = f"if(is_banned AND ({self.in_force}), count, 0)"
        deltas = flagged_slots.selectExpr(
            "user_id",
            f"count - {dropped_expr} AS accepted_clicks",
            f"{dropped_expr} AS dropped_clicks",
        )
        self.accounts.add(
            deltas.groupBy("user_id").agg(
                *sum_columns("accepted_clicks", "dropped_clicks")
            ),
            batch_id,
        )

    def accounts_of(self, banned_users: DataFrame) -> DataFrame:
        """Return each banned user's click counts and the source of their first ban (``job`` or ``outside``)."""
        enriched_users = banned_users.join(
            self.blacklist.read(), "user_id", "left"
        ).join(self.accounts.read(), "user_id", "left")
        return enriched_users.selectExpr(
            "user_id",
            "if(banned_batch IS NULL, 'outside', 'job') AS listed_by",
            "banned_batch",
            "coalesce(accepted_clicks, 0) AS accepted_clicks",
            "coalesce(dropped_clicks, 0) AS dropped_clicks",
        )

    def result(self) -> DataFrame:
        return self.accounts_of(self.blacklist.read().select("user_id"))


class OffenderWatch(AdJob):
    """Maintains running counts of all clicks per day, user and ad, and blacklists users who exceed ``threshold``.

    Detection only: no clicks are dropped, so peak counts stay current for blacklisted users. If ``sink`` is set,
    offenders are published to its blacklist, where a :class:`BanFeedback` job can enforce the bans.
    """

    output_mode = "update"
    # Use RocksDB because the aggregation state grows with the number of users.
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        threshold: int = BAN_THRESHOLD,
        max_lateness: str | None = None,
        sink: KeyValueSink | None = None,
    ):
        super().__init__(spark, location)
        self.threshold = threshold
        self.max_lateness = max_lateness
        self.sink = sink
        self.blacklist = self.keyed_table(
            "blacklist",
            "user_id string, already_listed boolean, peak_count bigint",
            ["user_id"],
        )

    def open(self, blacklist: DataFrame) -> None:
        """Initialize state from an existing blacklist. No-op if the job already has state."""
        initial_blacklist = blacklist.selectExpr(
            "user_id", "true AS already_listed", "0 AS peak_count"
        )
        self.blacklist.write(initial_blacklist, OPENING_BATCH)

    def transform(self, source: DataFrame) -> DataFrame:
        return aggregate_daily_clicks(
            super().transform(source), ["user_id", "ad_id"], self.max_lateness
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        peaks = batch_df.groupBy("user_id").agg(F.max("click_count").alias("new_peak"))
        increased_peaks = peaks.join(
            self.blacklist.read(before=batch_id), "user_id", "left"
        ).filter(F.col("new_peak") > F.coalesce("peak_count", F.lit(self.threshold)))
        self.blacklist.write(
            increased_peaks.selectExpr(
                "user_id",
                "coalesce(already_listed, false) AS already_listed",
                "new_peak AS peak_count",
            ),
            batch_id,
        )
        if self.sink:
            self.sink.put(build_blacklist_entries(self.blacklist.written_by(batch_id)))

    def result(self) -> DataFrame:
        return self.blacklist.read()
