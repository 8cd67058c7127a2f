"""Anomaly scores for days on which an account deviates from both its own history and its peers.

Each account has four signals per snapshot. A signal gets two absolute z-scores: one against the
account's earlier days, and one against accounts in the same deposit decile on the same day. Only
the smaller is used, since a bot's routine activity is unusual only relative to its peers, and a
price crash only relative to history. The daily score is the Euclidean norm over the signals.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.joins import broadcast_if_small
from lendscope.operators.snapshots import SnapshotCalendar
from lendscope.plans.activity import count_daily_events
from lendscope.plans.deciles import rank_depositors
from lendscope.storage.workspace import materialize

# Standard deviation floor per signal, below which differences are noise. Without it, the
# smallest change in a dormant account would have an infinite z-score.
_NOISE_FLOORS = {
    "deposit_change": 0.1,
    "debt_change": 0.25,
    "mode_switch": 0.2,
    "activity": 0.3,
}

# Added to amounts before taking logs, so that changes in dust balances are negligible.
_DUST_USD = 100.0


def with_exit_rows(accounts: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Add a zero-balance row on each snapshot day on which an account drops out of the data."""
    next_seen = F.lead("day").over(Window.partitionBy("user_address").orderBy("day"))
    next_snapshot = calendar.next_day(F.col("day"))
    current_row = F.struct("day", "deposit_usd", "debt_usd", "is_valued")
    exit_row = F.struct(
        F.when(~F.col("next_seen").eqNullSafe(next_snapshot), next_snapshot).alias(
            "day"
        ),
        F.lit(0.0).alias("deposit_usd"),
        F.lit(0.0).alias("debt_usd"),
        F.lit(True).alias("is_valued"),
    )
    df = accounts.withColumn("next_seen", next_seen)
    return df.select("user_address", F.inline(F.array(current_row, exit_row))).dropna(
        subset="day"
    )


def with_event_counts(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Add each account's daily count of credited ``events``."""
    by_day = F.map_from_entries(F.collect_list(F.struct("day", "events"))).alias(
        "events"
    )
    counts = (
        count_daily_events(events)
        .dropna(subset="day")
        .groupBy("user_address")
        .agg(by_day)
    )
    joined = accounts.join(counts, "user_address", "left")
    return joined.withColumn("events", F.zeroifnull(F.try_element_at("events", "day")))


def compute_daily_signals(accounts: DataFrame) -> DataFrame:
    """Compute daily signals from account rows with ``events`` and ``emode`` columns.

    A change is null on an account's first day, or if either day has an unvalued position.
    ``deposit_usd`` is the maximum of the two snapshots, so an emptied account is still scored.
    """
    by_day = Window.partitionBy("user_address").orderBy("day")

    def compute_log_change(column: str) -> Column:
        log_amount = F.when(F.col("is_valued"), F.log(F.col(column) + _DUST_USD))
        return log_amount - F.lag(log_amount).over(by_day)

    mode_changed = F.col("emode") != F.lag("emode").over(by_day)
    return accounts.select(
        "day",
        "user_address",
        F.greatest("deposit_usd", F.lag("deposit_usd").over(by_day)).alias(
            "deposit_usd"
        ),
        compute_log_change("deposit_usd").alias("deposit_change"),
        compute_log_change("debt_usd").alias("debt_change"),
        F.zeroifnull(mode_changed.cast("double")).alias("mode_switch"),
        F.log1p("events").alias("activity"),
    )


def compute_daily_scores(signals: DataFrame) -> DataFrame:
    """Compute ``score`` and ``main_signal`` per depositor and day. Null signals contribute zero.

    A day with no history is compared with the account's later days, or only with its peers if
    there are no later days.
    """
    by_day = Window.partitionBy("user_address").orderBy("day")
    prior_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def compute_history_z_score(name: str) -> Column:
        value = F.col(name)
        n_others = F.count(name).over(all_days) - 1
        mean, mean_square = (
            F.try_divide(F.sum(x).over(all_days) - x, n_others)
            for x in (value, value**2)
        )
        return F.coalesce(
            _abs_z_score(
                name, F.avg(name).over(prior_days), F.var_pop(name).over(prior_days)
            ),
            _abs_z_score(name, mean, mean_square - mean**2),
        )

    history_z = {f"own_{name}": compute_history_z_score(name) for name in _NOISE_FLOORS}
    scored = signals.withColumns(history_z)
    ranked = rank_depositors(scored, ["user_address", *_NOISE_FLOORS, *history_z])
    peer_stats = materialize(
        ranked.groupBy("day", "decile").agg(
            *(F.avg(name).alias(f"mean_{name}") for name in _NOISE_FLOORS),
            *(F.var_pop(name).alias(f"variance_{name}") for name in _NOISE_FLOORS),
        )
    )
    peer_z = {
        name: _abs_z_score(name, F.col(f"mean_{name}"), F.col(f"variance_{name}"))
        for name in _NOISE_FLOORS
    }
    z_scores = {
        name: F.zeroifnull(F.least(f"own_{name}", peer_z[name]))
        for name in _NOISE_FLOORS
    }
    named_scores = [
        F.struct(z.alias("size"), F.lit(name).alias("name"))
        for name, z in z_scores.items()
    ]
    return ranked.join(broadcast_if_small(peer_stats), ["day", "decile"]).select(
        "user_address",
        "day",
        "decile",
        reduce(F.hypot, z_scores.values()).alias("score"),
        F.greatest(*named_scores)["name"].alias("main_signal"),
    )


def find_most_anomalous_days(scores: DataFrame, review_threshold: float) -> DataFrame:
    """Return each account's highest-scoring day and how many days reach ``review_threshold``."""
    peak = F.max(F.struct("score", "day", "decile", "main_signal")).alias("peak")
    unusual_days = F.count_if(F.col("score") >= review_threshold).alias("unusual_days")
    return (
        scores.groupBy("user_address")
        .agg(peak, unusual_days)
        .select("user_address", "peak.*", "unusual_days")
        .withColumn("needs_review", F.col("unusual_days") > 0)
    )


def _abs_z_score(signal: str, mean: Column, variance: Column) -> Column:
    return F.abs(F.col(signal) - mean) / F.sqrt(variance + _NOISE_FLOORS[signal] ** 2)
