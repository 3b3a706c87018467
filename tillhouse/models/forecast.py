"""A week-ahead forecast of each outlet's daily orders."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal
from tillhouse.operators.keys import aggregate_by_key
from tillhouse.operators.scope import with_order_day
from tillhouse.session import materialize

DAYS_PER_WEEK = 7
# An outlet counts as open once its cumulative weighted orders reach this share of its total. This
# stops a low-weight outlier date from years ago from turning all days since into zero-order days.
OPENING_SHARE = 1e-4


def forecast_orders(
    headers: DataFrame,
    start_date: date,
    half_life_days: int = 28,
    prior_orders: int = 200,
) -> DataFrame:
    """Forecast the week from ``start_date`` for every outlet with earlier orders.

    A forecast is the outlet's level times a weekday factor. The full history is used, with weights
    that halve every ``half_life_days``. The factor is shrunk toward the chain-wide factor until
    the outlet has had about ``prior_orders`` on that weekday.
    ``actual`` and ``baseline`` (the count a week earlier) are included for evaluation; no data from
    ``start_date`` onward leaks into the forecast.
    """
    start = literal(start_date)
    daily_key = ["outlet_name", "order_day"]
    dated_orders = with_order_day(headers).dropna(subset=daily_key)
    decay = f"{0.5 ** (1 / half_life_days)}D"
    age = f"date_diff({start}, order_day)"
    daily_counts = aggregate_by_key(
        dated_orders.where(f"{age} > -{DAYS_PER_WEEK}"), daily_key, orders="count(*)"
    ).selectExpr(
        "outlet_name",
        "orders",
        f"{age} AS age",
        f"pmod(-{age}, {DAYS_PER_WEEK}) AS ahead",
        f"IF({age} > 0, orders * power({decay}, {age}), 0) AS weighted",
    )
    running_total = "sum(weighted) OVER (PARTITION BY outlet_name ORDER BY age DESC)"
    is_open = f"{running_total} >= {OPENING_SHARE} * sum(weighted) OVER (PARTITION BY outlet_name)"
    history = daily_counts.where("age > 0").selectExpr("*", f"{is_open} AS is_open")
    horizon = aggregate_by_key(
        history.where("is_open"), ["outlet_name"], open_days="max(age)"
    ).selectExpr("*", f"explode(sequence(0, {DAYS_PER_WEEK - 1})) AS ahead")
    weekday_counts = aggregate_by_key(
        daily_counts,
        ["outlet_name", "ahead"],
        seen="sum(weighted)",
        actual="sum(IF(age <= 0, orders, 0))",
        baseline=f"sum(IF(age BETWEEN 1 AND {DAYS_PER_WEEK}, orders, 0))",
    )
    # The weights of a weekday's open days, with or without orders, form a geometric series.
    num_weeks = f"(open_days + ahead) DIV {DAYS_PER_WEEK}"
    weekly_decay = f"power({decay}, {DAYS_PER_WEEK})"
    exposure = f"power({decay}, {DAYS_PER_WEEK} - ahead) * (1 - power({weekly_decay}, {num_weeks})) / (1 - {weekly_decay})"
    weekday_stats = horizon.join(
        weekday_counts, ["outlet_name", "ahead"], "left"
    ).fillna(0)
    weekday_stats = materialize(
        weekday_stats.selectExpr("*", f"{exposure} AS exposure")
    )

    chain_factors = ", ".join(
        f"{factor}D" for factor in _compute_chain_weekday_factors(weekday_stats)
    )
    outlet_window = "OVER (PARTITION BY outlet_name)"
    expected_orders = weekday_stats.selectExpr(
        "*", f"array({chain_factors})[ahead] AS factor"
    ).selectExpr(
        "*",
        f"factor * sum(seen) {outlet_window} / sum(exposure * factor) {outlet_window} AS expected",
    )
    outlet_adjustment = (
        f"(seen + {prior_orders}) / (expected * exposure + {prior_orders})"
    )
    return expected_orders.selectExpr(
        "outlet_name",
        f"date_add({start}, ahead) AS order_day",
        "actual",
        "baseline",
        f"expected * {outlet_adjustment} AS forecast",
    )


def _compute_chain_weekday_factors(
    weekday_stats: DataFrame, prior_orders: int = 20
) -> list[float]:
    """Return each forecast day's chain-wide seasonality factor, relative to a uniform week."""
    outlet_window = "OVER (PARTITION BY outlet_name)"
    uniform_orders = (
        f"exposure * sum(seen) {outlet_window} / sum(exposure) {outlet_window} AS even"
    )
    factor = f"(sum(seen) + {prior_orders}) / (sum(even) + {prior_orders})"
    factors = dict(
        aggregate_by_key(
            weekday_stats.selectExpr("*", uniform_orders), ["ahead"], factor=factor
        ).collect()
    )
    return [factors.get(days_ahead, 1.0) for days_ahead in range(DAYS_PER_WEEK)]
