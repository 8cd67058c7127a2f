"""Check ML results against brute force, simple baselines and held-out outcomes."""

import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lendscope.jobs import learning, risk
from lendscope.operators.kmeans import kmeans
from lendscope.operators.neighbours import find_nearest_neighbours
from tests.builders import action, balance_row, make_df, reserve, utc, write_market
from tests.comparison import assert_same_rows, query, sorted_rows


def portfolio_matrix(data_dir: str, condition: str) -> pd.DataFrame:
    shares = query(
        f"""SELECT user_address, underlying_asset,
                   held.deposit_usd / (total.deposit_usd + total.debt_usd) AS deposit,
                   held.debt_usd / (total.deposit_usd + total.debt_usd) AS debt
            FROM holdings AS held JOIN account_totals AS total USING (day, user_address)
            WHERE day = '2025-03-01' AND {condition}""",
        data_dir,
    )
    return shares.pivot(index="user_address", columns="underlying_asset").fillna(0)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def read_report(report_dir: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(report_dir.glob("*.csv"))))


def reported_auc(report_dir: Path, day: str) -> dict[str, float]:
    report = read_report(report_dir / "quality")
    assert report.day.nunique() == 2 and report.roc_auc.notna().all()
    return report[report.day == day].set_index("ranking").roc_auc.to_dict()


def index_by_account(df) -> pd.DataFrame:
    pdf = df if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()
    return pdf.set_index("user_address").sort_index()


@pytest.mark.parametrize("source", ["odd_data", "tiny_data"])
def test_collateral_rank_matches_power_iteration(spark, request, source):
    data_dir = request.getfixturevalue(source)
    pair_totals = query(
        """SELECT day, debt_asset, collateral_asset, coalesce(sum(piece_usd), 0) AS usd
           FROM asset_pairs LEFT JOIN pieces USING (day, collateral_asset, debt_asset)
           GROUP BY ALL""",
        data_dir,
    )
    expected = []
    for day, edges in pair_totals.groupby("day"):
        flow = edges.pivot(index="debt_asset", columns="collateral_asset", values="usd")
        transition_matrix = (
            flow.div(flow.sum(axis=1), axis=0).fillna(1 / len(flow)).to_numpy()
        )
        scores = np.full(len(flow), 1 / len(flow))
        for _ in range(300):
            scores = 0.15 / len(flow) + 0.85 * scores @ transition_matrix
        for asset, score in zip(flow.index, scores, strict=True):
            expected.append((day, asset, pytest.approx(score)))
    assert sorted_rows(risk.collateral_rank(spark, data_dir)) == expected


@pytest.mark.parametrize("source", ["odd_data", "medium_data"])
def test_similar_portfolios_approximate_exact_nearest_neighbours(
    spark, request, source
):
    data_dir = request.getfixturevalue(source)
    weights = portfolio_matrix(
        data_dir, "total.deposit_usd > 100 AND total.debt_usd > 100"
    )
    unit_vectors = weights.to_numpy() / np.linalg.norm(weights, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)

    actual = learning.similar_portfolios(spark, data_dir).toArrow().to_pandas()
    actual = actual.sort_values(["user_address", "place"])
    user_idx, neighbour_idx = map(
        weights.index.get_indexer, (actual.user_address, actual.neighbour_address)
    )
    assert actual.place.tolist() == [1, 2, 3, 4, 5] * len(weights)
    assert not actual.duplicated(["user_address", "neighbour_address"]).any()
    np.testing.assert_allclose(
        actual.similarity, similarities[user_idx, neighbour_idx], atol=1e-12
    )
    exact_top_k = -np.sort(-similarities, axis=1)[:, :5]
    assert (actual.similarity >= exact_top_k.ravel() - 0.02).mean() >= 0.98


def make_diversified_portfolios(
    count: int, n_deposits: int
) -> tuple[np.ndarray, list[tuple]]:
    """Generate portfolios of `n_deposits` deposits and two debts over 28 assets, as unit vectors and maps."""
    rng = np.random.default_rng(n_deposits)
    masks = [
        rng.random((count, 28)).argsort(axis=1) < n_positions
        for n_positions in (n_deposits, 2)
    ]
    amounts = np.hstack(masks) * rng.uniform(500, 1500, (count, 56))
    rows = [
        (str(i), {str(a): row[a] for a in np.flatnonzero(row)})
        for i, row in enumerate(amounts)
    ]
    return amounts / np.linalg.norm(amounts, axis=1, keepdims=True), rows


@pytest.mark.parametrize("deposits", [4, 6])
def test_neighbours_are_accurate_for_diversified_portfolios(spark, deposits):
    unit_vectors, rows = make_diversified_portfolios(30_000, deposits)
    actual = find_nearest_neighbours(
        make_df(spark, rows, id="string", vector="vector"), 5
    ).toPandas()
    actual = actual.astype({"id": int}).query("id < 1500").sort_values(["id", "place"])
    exact_top_k = -np.sort(-unit_vectors[:1500] @ unit_vectors.T, axis=1)[:, 1:6]
    assert (actual.similarity >= exact_top_k.ravel() - 0.02).mean() >= 0.95


def test_neighbours_do_not_depend_on_partition_count(spark):
    def compute_neighbours(n_partitions: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        vectors = make_df(session, rows, id="string", vector="vector").repartition(
            n_partitions
        )
        return sorted_rows(
            find_nearest_neighbours(vectors, 5), "id", "place", "neighbour"
        )

    _, rows = make_diversified_portfolios(3000, 4)
    assert compute_neighbours(1) == compute_neighbours(5)


@pytest.mark.parametrize("copies", [1, 3, 12_000])
def test_identical_vectors_are_matched_as_neighbours(spark, copies):
    rows = [(str(i), {"a": 2.0, "b": 1.0}) for i in range(copies)]
    actual = find_nearest_neighbours(
        make_df(spark, rows, id="string", vector="vector"), 5
    )
    matches = actual.where("id <> neighbour AND similarity > 0.999999").select(
        "id", "neighbour"
    )
    assert matches.distinct().count() == copies * min(5, copies - 1)


@pytest.mark.parametrize("source", ["odd_data", "small_data"])
def test_segments_are_competitive_with_largest_share_baseline(
    spark, request, tmp_path, source
):
    data_dir = request.getfixturevalue(source)
    weights = portfolio_matrix(data_dir, "total.deposit_usd > 100")

    def compute_centroid_distances(groups: pd.Series) -> np.ndarray:
        return np.linalg.norm(
            weights - weights.groupby(groups).transform("mean"), axis=1
        )

    actual = index_by_account(
        learning.portfolio_segments(spark, data_dir, str(tmp_path))
    )
    assert actual.segment.between(0, 7).all()
    np.testing.assert_allclose(
        actual.distance, compute_centroid_distances(actual.segment), atol=1e-12
    )
    top_position = pd.Series(weights.to_numpy().argmax(axis=1), weights.index)
    baseline = top_position.where(
        top_position.isin(top_position.value_counts().index[:7]), -1
    )
    assert (actual.distance**2).sum() <= 1.1 * (
        compute_centroid_distances(baseline) ** 2
    ).sum()

    profiles = read_report(tmp_path / "segment_profiles").groupby("segment")
    assert profiles.accounts.max().to_dict() == actual.segment.value_counts().to_dict()
    np.testing.assert_allclose(profiles.mean_share.sum(), 1)


def test_clusters_do_not_depend_on_row_order_or_partitions(spark):
    rng = random.Random(5)
    weights = [
        {name: rng.random() for name in rng.sample("abcdef", 3)} for _ in range(100)
    ]
    rows = list(enumerate(weights * 2))

    def assign_clusters(input_rows: list, n_partitions: int) -> list[tuple]:
        vectors = make_df(spark, input_rows, id="int", vector="vector").repartition(
            n_partitions
        )
        return sorted_rows(kmeans(vectors, 4), "id", "cluster")

    first = assign_clusters(rows, 1)
    second = assign_clusters(rows[::-1], 7)
    assert first == second
    assert [cluster for _, cluster in first[:100]] == [
        cluster for _, cluster in first[100:]
    ]


def test_liquidation_model_has_correct_labels_and_meets_baseline_auc(
    spark, medium_data, tmp_path
):
    expected = query(
        """SELECT user_address, health_factor,
                  user_address IN (SELECT user_address FROM health WHERE health_factor < 1
                                   AND day BETWEEN '2025-02-23' AND '2025-03-01') AS label
           FROM health
           WHERE day = '2025-02-22' AND deposit_usd > 100 AND debt_usd > 0
             AND health_factor >= 1""",
        medium_data,
    )
    actual = index_by_account(
        learning.liquidation_risk_model(spark, medium_data, str(tmp_path))
    )
    pd.testing.assert_frame_equal(
        actual.drop(columns="probability"), index_by_account(expected)
    )
    model_auc, baseline_auc = (
        roc_auc(actual.label, x) for x in (actual.probability, -actual.health_factor)
    )
    assert actual.probability.between(0, 1).all() and model_auc >= baseline_auc - 0.01
    metrics = reported_auc(tmp_path / "liquidation_risk", "2025-02-22")
    assert metrics == pytest.approx(
        {"baseline": baseline_auc, "model": model_auc}, abs=1e-3
    )


def test_inactivity_model_has_correct_labels_and_meets_baseline_auc(
    spark, small_data, tmp_path
):
    expected = query(
        """SELECT user_address, count(*) FILTER (feed_day <= '2025-01-30') AS event_count,
                  (DATE '2025-01-30' - max(feed_day) FILTER (feed_day <= '2025-01-30'))::INT
                      AS idle_days,
                  max(feed_day) <= '2025-01-30' AS label
           FROM credited WHERE feed_day BETWEEN DATE '2025-01-30' - 186 AND '2025-03-01'
           GROUP BY user_address HAVING event_count > 0""",
        small_data,
    )
    actual = index_by_account(
        learning.inactivity_model(spark, small_data, str(tmp_path))
    )
    pd.testing.assert_frame_equal(
        actual.drop(columns="probability"), index_by_account(expected)
    )
    model_auc, baseline_auc = (
        roc_auc(actual.label, x) for x in (actual.probability, actual.idle_days)
    )
    assert actual.probability.between(0, 1).all() and model_auc >= baseline_auc
    metrics = reported_auc(tmp_path / "inactivity", "2025-01-30")
    assert metrics == pytest.approx(
        {"baseline": baseline_auc, "model": model_auc}, abs=1e-3
    )


def test_debt_forecast_is_competitive_with_naive_baseline(spark, medium_data, tmp_path):
    debts = query(
        "SELECT day, underlying_asset, sum(debt_usd) AS usd FROM holdings GROUP BY ALL",
        medium_data,
    )
    result = (
        learning.asset_debt_forecast(spark, medium_data, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    np.testing.assert_allclose(
        result.actual_usd, result.merge(debts, how="left").usd.fillna(0)
    )
    cutoff_debts = debts[debts.day == date(2025, 2, 22)].drop(columns="day")
    naive_usd = result.merge(cutoff_debts, how="left").usd.fillna(0)
    error, baseline_error = (
        (result.actual_usd - x).abs().sum() for x in (result.forecast_usd, naive_usd)
    )
    assert (result.forecast_usd >= 0).all() and error <= 1.1 * baseline_error
    metrics = read_report(tmp_path / "debt_forecast/quality")
    assert metrics.forecast_error_usd.sum() == pytest.approx(error)


@pytest.mark.parametrize(
    "job, cutoff, outcome",
    [
        (learning.liquidation_risk_model, date(2025, 2, 22), "label"),
        (learning.inactivity_model, date(2025, 1, 30), "label"),
        (learning.asset_debt_forecast, date(2025, 2, 22), "actual_usd"),
    ],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, small_data, tmp_path, job, cutoff, outcome
):
    for name in ("balances", "reserves", "emodes", "actions"):
        table = pq.read_table(f"{small_data}/{name}.parquet")
        pq.write_table(
            table.filter(pc.field(0) <= cutoff), tmp_path / f"{name}.parquet"
        )
    assert_same_rows(
        job(spark, str(tmp_path)).drop(outcome), job(spark, small_data).drop(outcome)
    )


def test_flags_accounts_deviating_from_both_history_and_peers(spark, tmp_path):
    """On the last day the price crashes for all accounts, one is drained and one has an activity spike."""
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(12)]
    accounts = [f"u{i}" for i in range(200)] + ["bot", "drained", "burst"]
    balances = [
        balance_row(
            day, account, "A", 0 if (account, day) == ("drained", days[-1]) else 50_000
        )
        for day in days
        for account in accounts
    ]
    active_account_days = [("bot", day) for day in days] + [("burst", days[-1])]
    data_dir = write_market(
        tmp_path,
        balances=balances,
        reserves=[reserve(day, "A", 0.3 if day == days[-1] else 1.0) for day in days],
        actions=[
            action(utc(2025, 1, day.day), "supply", account, block)
            for block, (account, day) in enumerate(active_account_days * 60)
        ],
    )
    flagged_df = learning.unusual_accounts(spark, data_dir).where("needs_review")
    assert sorted_rows(flagged_df, "user_address", "day", "main_signal") == [
        ("burst", days[-1], "activity"),
        ("drained", days[-1], "deposit_change"),
    ]


def test_scores_all_depositors_and_flags_disappearances_but_not_feed_errors(
    spark, tmp_path
):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(10)]
    balances = [
        balance_row(day, f"u{i}", "A", 50_000) for day in days for i in range(200)
    ]
    balances += [balance_row(day, "unpriced", "B", 50_000) for day in days]
    balances += [
        balance_row(day, "garbled", "A", "NaN" if day == days[4] else 50_000)
        for day in days
    ]
    balances += [balance_row(day, "vanished", "A", 50_000) for day in days[:8]]
    balances += [balance_row(days[-1], "newcomer", "A", 50_000)]
    data_dir = write_market(
        tmp_path,
        balances=balances,
        reserves=[reserve(day, "A") for day in days]
        + [reserve(day, "B", None if day == days[6] else 1.0) for day in days],
        actions=[
            action(utc(2025, 1, day.day), "supply", "u0", 1) for day in days[:-1] * 60
        ],
    )
    scored_rows = sorted_rows(
        learning.unusual_accounts(spark, data_dir),
        "needs_review",
        "user_address",
        "day",
    )
    assert len(scored_rows) == 204
    assert [row[1:] for row in scored_rows if row[0]] == [("vanished", days[8])]


def test_forecast_trains_on_history_older_than_a_year(spark, tmp_path):
    """Debt grows linearly for 100 days, stays flat for over a year, then resumes growing."""
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(500)]
    debts = [100 * (min(offset, 100) + max(offset - 492, 0)) for offset in range(500)]
    data_dir = write_market(
        tmp_path,
        balances=[
            balance_row(day, "u1", "A", debt=debt) for day, debt in zip(days, debts)
        ],
        reserves=[reserve(day, "A") for day in days],
    )
    forecasts = learning.asset_debt_forecast(spark, data_dir, cutoff=days[-1])
    assert max(sorted_rows(forecasts, "forecast_usd")) == pytest.approx(
        (debts[-1] + 700,)
    )
