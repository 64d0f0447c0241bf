"""Session table joins shared by all session reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.ordering import nulls_last_key
from tallyhouse.operators.joining import JoinInputs, inherit_sample
from tallyhouse.operators.windows import GroupWindow, WindowValue
from tallyhouse.scratch import materialize

SESSION_ORDER = ("ts", "sessionid", "channel")
TOTAL_COLUMNS = ("payments", "gross_revenue", "net_revenue")


def session_month() -> Column:
    """Return the first day of the session's start month, aliased as `month`."""
    return month_start("ts").alias("month")


def session_day() -> Column:
    """Return the session's start date, aliased as `day`."""
    return F.to_date("ts").alias("day")


def session_sort_key(ts: str = "ts") -> Column:
    """Build a struct that orders a user's sessions by `ts`, `sessionid` and `channel`."""
    return nulls_last_key(
        ts=F.col(ts), sessionid=F.col("sessionid"), channel=F.col("channel")
    )


def net_amount() -> Column:
    """Return `amount` when `refunded` is false, and 0 when it is true or null."""
    return F.when(~F.col("refunded"), F.col("amount")).otherwise(0)


def unique_users() -> Column:
    """Count non-null user IDs. The input must already be aggregated per user."""
    return F.count("userid").alias("unique_users")


def paid_users() -> Column:
    """Count the `unique_users` with at least one payment."""
    return F.count(F.when(F.col("payments") > 0, F.col("userid"))).alias("paid_users")


def drop_null_session_ids(rows: DataFrame) -> DataFrame:
    """Drop rows with a null `sessionid`, since a null join key never matches."""
    return rows.filter(F.isnotnull("sessionid"))


def drop_null_user_ids(sessions: DataFrame) -> DataFrame:
    """Drop session rows with a null `userid`."""
    return sessions.filter(F.isnotnull("userid"))


def drop_null_timestamps(times: DataFrame) -> DataFrame:
    """Drop timestamp rows with a null `ts`."""
    return times.filter(F.isnotnull("ts"))


def drop_null_amounts(transactions: DataFrame) -> DataFrame:
    """Keep only payments: transactions with a non-null amount, even if zero or refunded."""
    return transactions.filter(F.isnotnull("amount"))


def sum_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum `TOTAL_COLUMNS`, grouped by `keys`."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def compute_session_totals(transactions: DataFrame) -> DataFrame:
    """Count transactions and payments (non-null amounts) and sum revenue per session."""
    return transactions.groupBy("sessionid").agg(
        F.count("*").alias("transactions"),
        F.count("amount").alias("payments"),
        F.sum("amount").alias("gross_revenue"),
        F.sum(net_amount()).alias("net_revenue"),
    )


def join_session_tables(
    sessions: DataFrame,
    times: DataFrame,
    *periods: Column,
    keep_undated: bool = False,
    transactions: DataFrame | None = None,
    paid_only: bool = False,
) -> DataFrame:
    """Join the session tables into weighted rows for downstream aggregation.

    `periods` are aliased, low-cardinality expressions of `ts`, such as its month, and must cover
    every time grain the report needs. Each output row represents `weight` rows of the standard
    join, with timestamps from `first_ts` to `last_ts` (nulls last). Passing `transactions` adds the
    columns of `compute_session_totals`, and `paid_only` drops sessions without a payment.

    By default this is a standard join, which shuffles each table once. A session ID that is a hot
    key in two tables would make that join quadratic, so rows with such IDs are pre-aggregated into
    weighted rows.
    """
    if paid_only:
        transactions = drop_null_amounts(transactions)
        inputs = JoinInputs(
            "sessionid", sessions=sessions, times=times, payments=transactions
        )
    else:
        inputs = JoinInputs("sessionid", sessions=sessions, times=times)
    how = "left" if keep_undated else "inner"

    def with_totals(times: DataFrame) -> DataFrame:
        if transactions is None:
            return times
        totals = compute_session_totals(transactions)
        return times.join(totals, "sessionid", "inner" if paid_only else "left")

    def standard_join(sessions: DataFrame, times: DataFrame) -> DataFrame:
        return _with_unit_weight(
            inputs.join(sessions, with_totals(times), how, "sessions"), periods
        )

    def aggregate_and_join(sessions: DataFrame, times: DataFrame) -> DataFrame:
        session_counts = sessions.groupBy(*sessions.columns).agg(
            F.count("*").alias("copies")
        )
        time_spans = with_totals(_aggregate_time_spans(times, periods))
        joined = inputs.salted_join(session_counts, time_spans, how, "sessions")
        weight = F.col("copies") * F.coalesce("weight", F.lit(1))
        return joined.withColumn("weight", weight).drop("copies")

    sessions_to_join = sessions if keep_undated else inputs.narrowed("sessions")
    return inputs.route(
        sessions_to_join, inputs.narrowed("times"), standard_join, aggregate_and_join
    )


def compute_payer_totals(
    sessions: DataFrame, times: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return weighted `TOTAL_COLUMNS` of paid sessions, to sum by `userid`, `channel` or `month`."""
    return _apply_weights(
        join_session_tables(
            sessions, times, session_month(), transactions=transactions, paid_only=True
        )
    )


def compute_all_totals(
    sessions: DataFrame, times: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the same totals as `compute_payer_totals`, but for all sessions.

    Sessions without transactions contribute null gross revenue and zero net revenue.
    """
    joined = join_session_tables(
        sessions, times, session_month(), keep_undated=True, transactions=transactions
    )
    net_revenue = F.when(F.isnull("transactions"), 0).otherwise(F.col("net_revenue"))
    return _apply_weights(joined.withColumn("net_revenue", net_revenue))


def compute_user_revenue(
    sessions: DataFrame, times: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute `gross_revenue` per user, null for non-payers. Null user IDs form one group."""
    payer_totals = compute_payer_totals(sessions.drop("channel"), times, transactions)
    all_users = payer_totals.unionByName(
        sessions.select("userid"), allowMissingColumns=True
    )
    return sum_totals(all_users, "userid").select("userid", "gross_revenue")


def visits(sessions: DataFrame, times: DataFrame, period: Column) -> DataFrame:
    """Pair each non-null `userid` with each `period` it had a session in. May return duplicates."""
    return join_session_tables(
        drop_null_user_ids(sessions).drop("channel"),
        drop_null_timestamps(times),
        period,
    )


def touches(
    sessions: DataFrame,
    times: DataFrame,
    transactions: DataFrame,
    **window_exprs: WindowValue,
) -> DataFrame:
    """Return distinct (`userid`, `sessionid`, `channel`, `ts`) touchpoints.

    Of these four columns, only `channel` is nullable. `amount` is the total paid in the session, or
    null if it has no payment. `window_exprs` are window functions over each user's touchpoints.
    """
    sessions = inherit_sample("sessionid", drop_null_user_ids(sessions), sessions)
    times = inherit_sample("sessionid", drop_null_timestamps(times), times)
    inputs = JoinInputs("sessionid", sessions=sessions, times=times)
    amounts = transactions.groupBy("sessionid").agg(F.sum("amount").alias("amount"))

    def standard_join(sessions: DataFrame, times: DataFrame) -> DataFrame:
        return (
            sessions.join(amounts, "sessionid", "left")
            .join(times, "sessionid")
            .distinct()
        )

    def deduplicate_and_join(sessions: DataFrame, times: DataFrame) -> DataFrame:
        sessions_with_amounts = inputs.salted_join(
            sessions.distinct(), amounts, "left", "sessions"
        )
        return inputs.salted_join(
            sessions_with_amounts, times.distinct(), "inner", "sessions", ["times"]
        )

    joined = inputs.route(
        *map(inputs.narrowed, ("sessions", "times")),
        standard_join,
        deduplicate_and_join,
    )
    joined = joined.select("userid", "sessionid", "channel", "ts", "amount")
    return _with_window_columns(joined, window_exprs, inputs, sessions)


def timed_rows(
    sessions: DataFrame, times: DataFrame, **window_exprs: WindowValue
) -> DataFrame:
    """Left join sessions to their timestamp rows, leaving `ts` null for unmatched sessions.

    `window_exprs` are window functions over each user's rows.
    """
    inputs = JoinInputs("sessionid", sessions=sessions, times=times)
    joined = inputs.salted_join(
        sessions, inputs.narrowed("times"), "left", "sessions", ["times"]
    )
    return _with_window_columns(
        joined.select(*sessions.columns, "ts"), window_exprs, inputs, sessions
    )


def get_timestamped_rows(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Inner join sessions to their timestamp rows."""
    inputs = JoinInputs("sessionid", sessions=sessions, times=times)
    sessions = inputs.narrowed("sessions")
    times = inputs.narrowed("times")
    joined = inputs.salted_join(sessions, times, "inner", "sessions", ["times"])
    return joined.select(*sessions.columns, "ts")


def joined_rows(
    sessions: DataFrame, times: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Left join all three session tables. Transactions match only through a timestamp row."""
    inputs = JoinInputs(
        "sessionid", sessions=sessions, times=times, transactions=transactions
    )
    joined = _join_with_salting(
        inputs,
        "left",
        sessions,
        drop_null_session_ids(times),
        drop_null_session_ids(transactions),
    )
    return joined.select(*sessions.columns, *joined.drop(*sessions.columns).columns)


def paid_rows(
    sessions: DataFrame, times: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the subset of `joined_rows` with a non-null amount."""
    tables = {
        "sessions": sessions,
        "times": times,
        "transactions": drop_null_amounts(transactions),
    }
    inputs = JoinInputs("sessionid", **tables)
    return _join_with_salting(inputs, "inner", *map(inputs.narrowed, tables))


def _join_with_salting(
    inputs: JoinInputs,
    how: str,
    sessions: DataFrame,
    times: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    times_with_transactions = inputs.salted_join(
        times, transactions, how, "times", ["transactions"]
    )
    return inputs.salted_join(
        sessions, times_with_transactions, how, "sessions", ["times", "transactions"]
    )


def _with_window_columns(
    rows: DataFrame,
    window_exprs: Mapping[str, WindowValue],
    inputs: JoinInputs,
    sessions: DataFrame,
) -> DataFrame:
    if not window_exprs:
        return rows
    if inputs.skewed:
        # Fan-out from a hot session ID can turn a user with a single session row into a hot key.
        rows = materialize(rows)
        return GroupWindow.sized_by(rows, "userid").apply(
            rows, SESSION_ORDER, **window_exprs
        )
    user_window = GroupWindow.sized_by(sessions, "userid")
    return user_window.apply(user_window.prepared(rows), SESSION_ORDER, **window_exprs)


def _aggregate_time_spans(times: DataFrame, periods: Sequence[Column]) -> DataFrame:
    no_null_timestamps = F.count("ts") == F.count("*")
    return times.groupBy("sessionid", *periods).agg(
        F.count("*").alias("weight"),
        F.min("ts").alias("first_ts"),
        F.when(no_null_timestamps, F.max("ts")).alias("last_ts"),
    )


def _with_unit_weight(rows: DataFrame, periods: Sequence[Column]) -> DataFrame:
    span_columns = {
        "weight": F.lit(1).cast("long"),
        "first_ts": F.col("ts"),
        "last_ts": F.col("ts"),
    }
    return rows.withColumns(span_columns).select("*", *periods).drop("ts")


def _apply_weights(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.col(name) * F.col("weight") for name in TOTAL_COLUMNS}
    )
