"""What one symbol's earlier trades say about each of its calendar days.

These functions run in tasks, each on the trades of one symbol.  A symbol has at most one
trade a day, so they hold no more than the span of its history, however many lines it has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Python workers get these functions by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Smoothing factors of the exponential statistics and their column suffixes.
EWM_ALPHAS = {"01": 0.1, "03": 0.3}
#: Length of the trailing rolling frame in calendar days (the day itself excluded).
ROLLING_DAYS = 30
#: Calendar days that are worked out together.
PIECE_DAYS = 1 << 16

#: State after a price for each smoothing factor: mean m, variance v, and u, one minus
#: the sum of squared weights.
EWM_NUMBERS = [f"{x}_{sfx}" for sfx in EWM_ALPHAS for x in "mvu"]


def column(trades: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column, 0 where they are null, and where they are not."""
    values = trades[name]
    if pa.types.is_date(values.type):
        values = values.cast(pa.int32())
    return pc.fill_null(values, 0).to_numpy(), pc.is_valid(values).to_numpy()


def price_states(trades: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(states, days, known): the exponential state before the first trade and after each one.

    ``days`` has the day of each state's last price, where ``known``.  Weights decay across the
    calendar days between prices and are renormalised at each price.  ``u`` gives the
    bias-corrected deviation ``sqrt(v / u)`` without cancellation after long gaps.
    """
    state, start_day = (0.0,) * len(EWM_NUMBERS), None
    if "start" in trades.column_names:
        state = tuple(trades["start"][0].as_py()[n] for n in EWM_NUMBERS)
        start_day = column(trades, "start_day")[0][0].item() if trades["start_day"][0].is_valid else None
    last = start_day
    states, days = [state], [last]
    for day, price in zip(column(trades, "trade_date")[0].tolist(), trades["mid_price"].to_pylist()):
        if price is not None and (start_day is None or day > start_day):
            moved_on = []
            for i, a in enumerate(EWM_ALPHAS.values()):
                m, v, u = state[3 * i : 3 * i + 3]
                decayed = 0.0 if last is None else (1.0 - a) ** (day - last)
                r = decayed / (decayed + a)
                moved = price - m
                moved_on += [m + (1 - r) * moved, r * (v + (1 - r) * moved * moved), r * r * u + 2 * r * (1 - r)]
            state, last = tuple(moved_on), day
        states.append(state)
        days.append(last)
    return np.array(states), np.array([d or 0 for d in days], np.int32), np.array([d is not None for d in days])


def trade_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each trade with the day of the trade before it and the exponential state after it."""
    trades = pa.Table.from_batches(batches).sort_by("trade_date").combine_chunks()
    states, days, known = price_states(trades)
    day = trades["trade_date"].combine_chunks()
    yield pa.RecordBatch.from_arrays(
        [trades["symbol"].combine_chunks(), day, trades["mid_price"].combine_chunks(), pa.concat_arrays([pa.nulls(1, day.type), day[:-1]]),
         pa.StructArray.from_arrays([pa.array(n) for n in states[1:].T], EWM_NUMBERS),
         pa.array(days[1:], pa.int32(), mask=~known[1:]).cast(pa.date32())],
        ["symbol", "trade_date", "mid_price", "earlier", "state", "state_day"])


def trailing_sums(days: np.ndarray, values: np.ndarray, first: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of each row of ``values`` over the frame of each of ``n`` days from ``first`` on, and squared deviations.

    The first two rows are the number and the value of the prices, which the deviations are of.
    """
    at = slice(*np.searchsorted(days, [first - ROLLING_DAYS, first + n]))
    each = np.zeros((len(values), n + ROLLING_DAYS))
    each[:, days[at] - (first - ROLLING_DAYS)] = values[:, at]
    frames = [each[:, k : k + n] for k in range(ROLLING_DAYS)]
    sums = np.zeros((len(values), n))
    for f in frames:
        sums += f
    mean, squares = sums[1] / np.maximum(sums[0], 1), np.zeros(n)
    for f in frames:
        squares += np.where(f[0] > 0, f[1] - mean, 0) ** 2
    return sums, squares


def symbol_days(trades: pa.Table, since: int | None, until: int | None, backfill: bool) -> Iterator[dict[str, pa.Array]]:
    """The features of each calendar day that earlier trades give, in pieces of the calendar.

    The calendar runs from the first to the last trade, or from ``since`` and to ``until``.
    """
    trades = trades.sort_by("trade_date").combine_chunks()
    day, _ = column(trades, "trade_date")
    price, priced = column(trades, "mid_price")
    spread, has_spread = column(trades, "spread")
    volume, has_volume = column(trades, "volume_ton")
    states, _, known_state = price_states(trades)
    values = np.array([priced, price, has_spread, spread, has_volume, volume], float)
    start, end = int(day[0]) if since is None else since, int(day[-1]) if until is None else until
    # For each trade, itself or else the next one with a price that a later day can look back on.
    fills = np.where(priced & (day < end), np.arange(len(day)), len(day))
    fills = np.minimum.accumulate(fills[::-1])[::-1]

    for first in range(start, end + 1, PIECE_DAYS):
        t = np.arange(first, min(first + PIECE_DAYS, end + 1))
        last = np.searchsorted(day, t) - 1
        look = lambda source, at, known: pa.array(source[np.clip(at, 0, len(source) - 1)].astype(float), mask=~known)
        traded = np.minimum(last + 1, len(day) - 1)
        source = fills[np.maximum(last, 0)] if backfill else last
        has_source = (source >= 0) & (source < len(day))
        has_source &= priced[np.clip(source, 0, len(day) - 1)]
        age = np.where(last >= 0, t - day[np.maximum(last, 0)], 1)
        (n, prices, n_spread, spreads, n_volume, volumes), squares = trailing_sums(day, values, first, len(t))
        out = {
            "trade_date": pa.array(t.astype(np.int32)).cast(pa.date32()),
            "mid_price": look(price, traded, (day[traded] == t) & priced[traded]),
            "lag_price": look(price, source, has_source),
            "lag_distance": pa.array(age.astype(float), mask=(last < 0) & (not (backfill and end > day[0]))),
            "lag_price_twice": look(price, last - 1, (last > 0) & priced[np.maximum(last - 1, 0)]),
            "second_last_price_distance": pa.array((t - day[np.maximum(last - 1, 0)]).astype(float), mask=last < 1),
            "mid_price_ma_30": pa.array(prices / np.maximum(n, 1), mask=n == 0),
            "mid_price_std_30": pa.array(np.where(n > 1, np.sqrt(squares / np.maximum(n - 1, 1)), 0.0)),
            "mid_price_count_30": pa.array(n),
            "spread_mean": pa.array(spreads / np.maximum(n_spread, 1), mask=n_spread == 0),
            "volume_ton_mean": pa.array(volumes / np.maximum(n_volume, 1), mask=n_volume == 0),
            "volume_ton_sum": pa.array(volumes),
        }
        known = known_state[last + 1]
        for i, sfx in enumerate(EWM_ALPHAS):
            m, v, u = states[last + 1, 3 * i : 3 * i + 3].T
            out[f"mid_price_ema_{sfx}"] = pa.array(m, mask=~known)
            out[f"mid_price_estd_{sfx}"] = pa.array(np.sqrt(v / np.where(u > 0, u, 1)), mask=~(known & (u > 0)))
        yield out
