"""Channel attribution models for revenue and first-payment conversions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators import windows
from tallyhouse.operators.chains import removal_effects
from tallyhouse.operators.windows import GroupWindow
from tallyhouse.scratch import materialize
from tallyhouse.sessions import joins
from tallyhouse.sources.raw import RawTables, Source

# Shares are added at the start of a payment's lookback window and subtracted at the end. Decimals
# cancel exactly, whereas doubles would leave floating-point error on touches with no credit.
_SHARE_TYPE = "decimal(38, 16)"

# Event types for the `edge` column of a user's timeline. Their values break timestamp ties so that
# both window boundaries are inclusive.
_OPENS, _TOUCH, _CLOSES = -1, 0, 1


def first_last_touch_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each known user's full revenue to both their first- and last-touch channel."""
    raw = RawTables(spark, source)
    joined = joins.join_session_tables(
        joins.drop_null_user_ids(raw.sessions),
        raw.times,
        keep_undated=True,
        transactions=raw.transactions,
    )
    user_totals = joined.groupBy("userid").agg(
        F.min(joins.session_sort_key("first_ts"))["channel"].alias("first"),
        F.max(joins.session_sort_key("last_ts"))["channel"].alias("last"),
        *(
            F.sum(F.col(name) * F.col("weight")).alias(name)
            for name in joins.TOTAL_COLUMNS
        ),
    )
    attributed = user_totals.unpivot(
        joins.TOTAL_COLUMNS, ["first", "last"], "touch", "channel"
    )
    return attributed.groupBy("touch", "channel").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("payments") > 0).alias("paid_users"),
        sum_or_zero("gross_revenue").alias("gross_revenue"),
        sum_or_zero("net_revenue").alias("net_revenue"),
    )


def linear_touch_attribution(
    spark: SparkSession, source: Source, lookback_days: int = 30
) -> DataFrame:
    """Split each payment evenly over its user's touches in the lookback window and sum by channel.

    Both boundaries are inclusive, so the paying touch also gets credit. Joining payments to touches
    would be quadratic in a user's sessions, so two running sums are used instead: one counts the
    touches in each payment's window, the other sums the shares of the windows containing a touch.
    """
    raw = RawTables(spark, source)
    touches = joins.touches(raw.sessions, raw.times, raw.transactions)
    touches = materialize(touches.drop("sessionid"))
    user_window = GroupWindow.sized_by(touches, "userid")
    lookback = timedelta(days=lookback_days)
    touches = user_window.separated(touches)
    shares = user_window.prepared(_compute_touch_shares(touches, user_window, lookback))

    credit_delta = F.when(F.col("edge") == _OPENS, F.col("share")).otherwise(
        -F.col("share")
    )
    timeline = _add_window_boundaries(touches.drop("amount"), shares, lookback).drop(
        "paid_at"
    )
    running = user_window.apply(
        timeline, ["ts", "edge"], credit=windows.running_sum(credit_delta)
    )
    attributed = running.filter(F.col("edge") == _TOUCH)
    return attributed.groupBy("channel").agg(
        F.count("*").alias("touches"),
        F.sum("credit").cast("double").alias("credited_revenue"),
    )


def first_purchase_journey(spark: SparkSession, source: Source) -> DataFrame:
    """Count the touches and calendar days from each user's first session to their first payment.

    For users who never paid, the payment columns are null and `touches` counts all their touches.
    """
    touches = _build_journeys(RawTables(spark, source), seq=windows.row_number())

    def max_if(condition: Column, column: str) -> Column:
        return F.max(F.when(condition, F.col(column)))

    is_first_touch = F.col("seq") == 1
    is_conversion = F.col("converts")
    journeys = touches.groupBy("userid").agg(
        max_if(is_first_touch, "ts").alias("first_ts"),
        max_if(is_first_touch, "channel").alias("first_channel"),
        max_if(is_conversion, "ts").alias("paid_ts"),
        max_if(is_conversion, "channel").alias("paid_channel"),
        F.count("*").alias("touches"),
    )
    return journeys.withColumn("days_to_purchase", F.datediff("paid_ts", "first_ts"))


def markov_channel_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each channel's removal effect, the relative drop in conversion probability.

    A journey runs from the start state through a user's channels and ends in conversion at the
    first paid touch, or otherwise in loss. The Markov chain uses the transition frequencies
    observed across all journeys. `journeys` counts the users whose journey includes the channel.
    """
    start = _markov_state("start")
    conversion = _markov_state("conversion")
    loss = _markov_state("loss")
    state = _markov_state("channel", F.col("channel"))
    touches = _build_journeys(
        RawTables(spark, source), before=windows.lag(state), after=windows.lead("ts")
    )
    outcome = F.when(F.col("converts"), conversion).when(F.isnull("after"), loss)
    visits = materialize(
        touches.select(
            "userid", "before", state.alias("state"), outcome.alias("outcome")
        )
    )
    incoming = F.array(F.coalesce("before", start), "state")
    terminal = F.array("state", "outcome")
    transitions = F.when(F.isnull("outcome"), F.array(incoming)).otherwise(
        F.array(incoming, terminal)
    )
    transition_counts = (
        visits.select(F.explode(transitions).alias("move"))
        .groupBy(F.col("move")[0].alias("state"), F.col("move")[1].alias("target"))
        .count()
    )

    journeys = visits.groupBy("state").agg(F.count_distinct("userid").alias("journeys"))
    return journeys.join(
        removal_effects(transition_counts, start, conversion), "state"
    ).select("state.channel", "journeys", "removal_effect")


def _build_journeys(raw: RawTables, **window_exprs: windows.WindowValue) -> DataFrame:
    """Return each user's touches through their first paid touch, which is flagged `converts`.

    `window_exprs` are evaluated over all of the user's touches, before filtering.
    """
    is_paid = F.isnotnull("amount")
    running_paid_count = windows.running_sum(is_paid.cast("int"))
    touches = joins.touches(
        raw.sessions,
        raw.times,
        raw.transactions,
        paid_so_far=running_paid_count,
        **window_exprs,
    )
    no_prior_payment = F.col("paid_so_far") == is_paid.cast("int")
    return touches.filter(no_prior_payment).withColumn("converts", is_paid)


def _markov_state(kind: str, channel: Column | None = None) -> Column:
    """Build a Markov state. `kind` distinguishes a null or "start" channel from special states."""
    return F.struct(
        F.lit(kind).alias("kind"), F.lit(channel).cast("string").alias("channel")
    )


def _compute_touch_shares(
    touches: DataFrame, user_window: GroupWindow, lookback: timedelta
) -> DataFrame:
    """Compute the revenue `share` per touch in the lookback window of each (`userid`, `paid_at`).

    Each paid touch also emits its window boundaries, so the timeline takes one pass over `touches`.
    """
    ts = F.col("ts")
    edge = F.col("edge")
    amount = F.col("amount")
    is_touch = edge == _TOUCH
    edges = F.when(amount.isNull(), F.lit([_TOUCH])).otherwise(
        F.lit([_OPENS, _TOUCH, _CLOSES])
    )
    event_cols = {
        "ts": F.when(edge == _OPENS, ts - F.lit(lookback)).otherwise(ts),
        "paid_at": F.when(~is_touch, ts),
        "amount": F.when(edge == _CLOSES, amount),
    }
    timeline = (
        touches.drop("channel")
        .withColumn("edge", F.explode(edges))
        .withColumns(event_cols)
    )
    running = user_window.apply(
        timeline,
        ["ts", "edge"],
        touches_so_far=windows.running_sum(is_touch.cast("int")),
    )
    touches_in_window = F.max_by("touches_so_far", edge) - F.min_by(
        "touches_so_far", edge
    )
    share = F.sum(amount).cast(_SHARE_TYPE) / touches_in_window
    by_purchase = running.filter(~is_touch).groupBy("userid", "paid_at")
    return by_purchase.agg(share.cast(_SHARE_TYPE).alias("share"))


def _add_window_boundaries(
    touches: DataFrame, purchases: DataFrame, lookback: timedelta
) -> DataFrame:
    """Union the touches with a start and an end event for each purchase's lookback window."""
    paid_at = F.col("paid_at")
    window_start = F.struct(
        (paid_at - F.lit(lookback)).alias("ts"), F.lit(_OPENS).alias("edge")
    )
    window_end = F.struct(paid_at.alias("ts"), F.lit(_CLOSES).alias("edge"))
    bounds = purchases.select("*", F.inline(F.array(window_start, window_end)))
    return touches.withColumn("edge", F.lit(_TOUCH)).unionByName(
        bounds, allowMissingColumns=True
    )
