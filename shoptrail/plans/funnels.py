"""Session-level purchase and page-path funnels.

Both funnels pre-aggregate by session and clock hour, then merge the hourly summaries per session,
so no single task has to process all rows of a long session.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import CLICK, ORDER, PAY, is_kind, sales_kind
from shoptrail.functions.times import epoch_seconds_to_date
from shoptrail.plans.ingest import filter_session_actions
from shoptrail.plans.trails import hour_number, build_session_steps

# Placeholder in an encoded sequence for an off-path page or a truncated section.
_OFF_PATH_SYMBOL = "_"
# The path's distinct pages are encoded as consecutive code points starting at this one.
_FIRST_LETTER = ord("a")


def build_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions that click, then order, then pay, by session start date."""
    second = F.col("second")
    first_click = F.col("first_click")
    hour = F.col("hour")
    summaries = (
        filter_session_actions(actions.withColumn("kind", sales_kind()))
        .groupBy("session_id", hour_number().alias("hour"))
        .agg(
            F.min(second).alias("start"),
            F.min(F.when(is_kind(CLICK), second)).alias("first_click"),
            F.max(F.when(is_kind(PAY), second)).alias("last_pay"),
            # The set is bounded at 3,600 distinct seconds per hour.
            F.collect_set(F.when(is_kind(ORDER), second)).alias("orders"),
        )
        .withColumn("first_order", F.array_min("orders"))
        .withColumn(
            "order_after_click",
            F.array_min(
                F.filter("orders", lambda order_time: order_time >= first_click)
            ),
        )
    )
    first_click_hour = F.min(F.when(first_click.isNotNull(), hour)).over(
        Window.partitionBy("session_id")
    )
    qualifying_order = F.when(hour > first_click_hour, F.col("first_order")).otherwise(
        F.col("order_after_click")
    )
    sessions = (
        summaries.withColumn("counted_order", qualifying_order)
        .groupBy("session_id")
        .agg(
            epoch_seconds_to_date("min(start)").alias("start_date"),
            F.min(first_click).alias("click"),
            F.min("counted_order").alias("order"),
            F.max("last_pay").alias("pay"),
        )
    )
    return sessions.groupBy("start_date").agg(
        F.count("*").alias("sessions"),
        F.count("click").alias("clicked"),
        F.count("order").alias("ordered"),
        F.count_if(F.col("pay") >= F.col("order")).alias("paid"),
    )


def _longest_prefix_match(sequence: Column, pattern: str) -> Column:
    """Return the length of the longest prefix of ``pattern`` that is a substring of ``sequence``."""
    return sum(
        sequence.contains(pattern[:length]).cast("int")
        for length in range(1, len(pattern) + 1)
    )


def _encode_hourly_sequences(
    actions: DataFrame, symbols: dict[int, str], max_repeats: int
) -> DataFrame:
    """Encode each session hour as a ``trail`` string with one symbol per action, up to ``max_repeats`` per step."""
    cases = (
        F.when(F.col("page_id") == page, symbol) for page, symbol in symbols.items()
    )
    encoded_step = F.repeat(
        F.coalesce(*cases, F.lit(_OFF_PATH_SYMBOL)),
        F.expr(f"int(least(repeats, {max_repeats}))"),
    )
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("second", "page_id", encoded_step.alias("letters")))
    )
    sequence = F.array_join(sorted_steps["letters"], "")
    return (
        build_session_steps(actions)
        .groupBy("session_id", "hour")
        .agg(sequence.alias("trail"))
    )


def _summarize_hourly_matches(hourly_sequences: DataFrame, pattern: str) -> DataFrame:
    """Summarize how each session hour advances a match of ``pattern``.

    ``leads_to`` maps each starting stage to the stage reached after the hour, allowing gaps. ``direct`` is the
    longest contiguous match, and ``ends`` holds the sequence's prefix and suffix to detect contiguous matches
    that cross an hour boundary.
    """
    sequence = F.col("trail")
    pattern_symbols = F.lit(list(pattern))
    pattern_len = F.lit(len(pattern))

    def advance_stage(stage: Column, symbol: Column) -> Column:
        return F.when(F.get(pattern_symbols, stage) == symbol, stage + 1).otherwise(
            stage
        )

    transitions = F.transform(
        F.sequence(F.lit(0), pattern_len),
        lambda stage: F.aggregate("on_path", stage, advance_stage),
    )
    truncated = F.concat(
        F.left(sequence, pattern_len),
        F.lit(_OFF_PATH_SYMBOL),
        F.right(sequence, pattern_len),
    )
    return hourly_sequences.withColumn(
        "on_path", F.split(F.translate(sequence, _OFF_PATH_SYMBOL, ""), "")
    ).select(
        "session_id",
        "hour",
        transitions.alias("leads_to"),
        _longest_prefix_match(sequence, pattern).alias("direct"),
        F.when(F.length(sequence) > 2 * len(pattern), truncated)
        .otherwise(sequence)
        .alias("ends"),
    )


def build_path_funnel(actions: DataFrame, path: Sequence[int]) -> DataFrame:
    """Count the sessions that reach each step of ``path``, both in order (gaps allowed) and contiguously."""
    symbols = {
        page: chr(_FIRST_LETTER + index)
        for index, page in enumerate(dict.fromkeys(path))
    }
    pattern = "".join(symbols[page] for page in path)
    # No match can use more repeats of a page than the path has steps.
    summaries = _summarize_hourly_matches(
        _encode_hourly_sequences(actions, symbols, max_repeats=len(path)), pattern
    )
    sorted_summaries = F.sort_array(
        F.collect_list(F.struct("hour", "leads_to", "direct", "ends"))
    )
    sessions = summaries.groupBy("session_id").agg(sorted_summaries.alias("hours"))

    hours = F.col("hours")
    session_stages = sessions.withColumn(
        "seams", F.array_join(hours["ends"], "")
    ).select(
        F.aggregate(
            hours["leads_to"], F.lit(0), lambda stage, transitions: transitions[stage]
        ).alias("in_order"),
        F.greatest(
            F.array_max(hours["direct"]), _longest_prefix_match(F.col("seams"), pattern)
        ).alias("direct"),
    )
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(page).cast("long").alias("page_id"),
            F.count_if(F.col("in_order") >= step).alias("sessions_in_order"),
            F.count_if(F.col("direct") >= step).alias("sessions_direct"),
        )
        for step, page in enumerate(path, start=1)
    ]
    return session_stages.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))
