"""Tests comparing the generic operators with brute-force reference implementations."""

from datetime import date, datetime, timedelta
from itertools import accumulate, groupby
from random import Random

import pandas as pd
import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows
from unspent.operators.date_ranges import RangeJoin
from unspent.operators.lookup import broadcast_if_small, look_up, prefilter_by_keys
from unspent.operators.markov import solve_discounted_values
from unspent.operators.ordered import (
    fold_days,
    next_value,
    previous_value,
    scan_in_order,
    preceding_sum,
)
from unspent.operators.series import fill_days, fill_months

POINTS_SCHEMA = "key int, day date"
RANGES_SCHEMA = "key int, since date, until date"
RANGE_JOIN = RangeJoin("key", "day", "since", "until")


@pytest.fixture
def frame(spark):
    return lambda rows, schema: spark.createDataFrame(
        pd.DataFrame(rows, dtype=object), schema
    )


def random_date_near_epoch(rng: Random) -> date:
    """Return a random date near the Unix epoch, where day numbers change sign."""
    return date(1970, 1, 1) + timedelta(days=rng.randint(-120, 120))


@pytest.mark.parametrize("longest_days", [1, 7, 1000])
def test_range_join_counts_each_point_once_per_range(frame, longest_days):
    rng = Random(longest_days)
    points = [(rng.randint(1, 3), random_date_near_epoch(rng)) for _ in range(900)]
    starts = [(rng.randint(1, 4), random_date_near_epoch(rng)) for _ in range(300)]
    ranges = [
        (key, start, start + timedelta(rng.randrange(longest_days)))
        for key, start in starts
    ] * 2
    counts = {
        r: sum(key == r[0] and r[1] <= day <= r[2] for key, day in points)
        for r in ranges
    }

    result_df = RANGE_JOIN.aggregate(
        frame(ranges, RANGES_SCHEMA),
        frame(points, POINTS_SCHEMA),
        F.count("*"),
        longest_days=longest_days,
    )

    assert_same_rows(
        result_df.collect(), [(*r, count) for r, count in counts.items() if count]
    )


def test_range_join_raises_when_range_exceeds_max_length(frame):
    ranges_df = frame([(1, date(2026, 1, 1), date(2026, 1, 7))], RANGES_SCHEMA)
    points_df = frame([(1, date(2026, 1, 7))], POINTS_SCHEMA)

    with pytest.raises(PySparkException, match="longer than 6 days"):
        RANGE_JOIN.aggregate(
            ranges_df, points_df, F.count("*"), longest_days=6
        ).collect()


@pytest.mark.parametrize("block_days", [1, 7, 1000])
def test_range_lookup_returns_containing_range(frame, block_days):
    rng = Random(block_days)
    points = [(rng.randint(1, 2), random_date_near_epoch(rng)) for _ in range(300)]
    boundaries = sorted({random_date_near_epoch(rng) for _ in range(30)})
    ranges = [(1, start, end) for start, end in zip(boundaries[::2], boundaries[1::2])]

    def find_range(key: int, day: date) -> tuple:
        return next(
            (r[1:] for r in ranges if r[0] == key and r[1] <= day <= r[2]), (None, None)
        )

    result_df = RANGE_JOIN.look_up(
        frame(points, POINTS_SCHEMA),
        frame(ranges, RANGES_SCHEMA),
        block_days=block_days,
    )

    assert_same_rows(
        result_df.collect(), [(*point, *find_range(*point)) for point in points]
    )


def test_scan_in_order_matches_sequential_scan_per_key(frame):
    rng = Random(0)
    # These timestamps span midnight and the spring DST gap in the test time zone.
    timestamps = [
        datetime(2025, 9, 27, 20) + timedelta(minutes=25 * step) for step in range(25)
    ]
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3]),
            rng.choice(timestamps),
            n,
            rng.choice([None, None, n]),
        )
        for n in range(150)
    ]
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group)
        for index, row in enumerate(group_rows):
            preceding = [value for *_, value in group_rows[:index] if value is not None]
            next_id = group_rows[index + 1][2] if index + 1 < len(group_rows) else None
            expected.append(
                (*row, sum(preceding), preceding[-1] if preceding else None, next_id)
            )

    result_df = scan_in_order(
        frame(rows, "key int, at timestamp_ntz, id int, value int"),
        "key",
        "at",
        ["id"],
        total=preceding_sum(F.col("value")),
        last_value=previous_value(F.col("value")),
        next_id=next_value(F.col("id")),
    )

    assert_same_rows(result_df.collect(), expected)


def test_fold_days_propagates_state_across_long_sequence(frame):
    rng = Random(0)
    steps = [rng.randint(-5, 5) for _ in range(400)]
    states = list(
        accumulate(steps, lambda state, step: min(max(state + step, 0), 9), initial=0)
    )
    rows = [(key, day, step) for key in (1, 2) for day, step in enumerate(steps)]

    result_df = fold_days(
        frame(rng.sample(rows, len(rows)), "key int, day int, step int"),
        "key",
        "day",
        F.lit(0),
        lambda state, row: F.least(F.greatest(state + row["step"], F.lit(0)), F.lit(9)),
    )

    assert collect_sorted_rows(result_df) == [
        (*row, states[row[1]], states[row[1] + 1]) for row in rows
    ]


def test_salted_lookup_matches_left_join(frame):
    input_df = frame([(1, 1), (1, 1), (1, 2), (2, 1), (None, 1)], "key int, salt int")
    lookup_df = frame([(1, "one"), (3, "three")], "key int, name string")

    result_df = look_up(input_df, lookup_df, "key", ["salt"])

    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        input_df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize(
    ("size", "is_broadcast"), [(0, True), (3, True), (4, False), (9, False)]
)
def test_broadcasts_only_small_tables_and_preserves_all_rows(
    spark, capsys, size, is_broadcast
):
    result_df = broadcast_if_small(spark.range(size), most_rows=3)

    result_df.explain("extended")

    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast
    assert collect_sorted_rows(result_df) == [(n,) for n in range(size)]


def test_gaps_in_series_are_filled_with_zeros(frame):
    series_df = frame(
        [(date(2025, 12, 1), 5), (date(2026, 2, 1), 7)], "start date, amount int"
    )

    monthly_df = fill_months(series_df, "start", date(2026, 3, 17))
    daily_df = fill_days(series_df, "start", date(2026, 1, 31), date(2026, 2, 2))

    assert [(start.month, n) for start, n in collect_sorted_rows(monthly_df)] == [
        (12, 5),
        (1, 0),
        (2, 7),
        (3, 0),
    ]
    assert [(start.day, n) for start, n in collect_sorted_rows(daily_df)] == [
        (31, 0),
        (1, 7),
        (2, 0),
    ]


def test_discounted_values_satisfy_bellman_equation(frame):
    rewards_df = frame([(1, 10.0), (2, 19.0), (3, 5.0)], "state bigint, reward double")
    transitions_df = frame(
        [(1, 2, 0.5), (1, 9, 0.25), (1, None, 0.25), (2, 2, 1.0)],
        "state bigint, next_state bigint, probability double",
    )

    values_df = solve_discounted_values(rewards_df, transitions_df, 0.05)

    assert_same_rows(values_df.collect(), [(1, 10.5), (2, 20.0), (3, 5.0)])


@pytest.mark.parametrize("states", [7, 400])
def test_discounted_values_match_numpy_for_closed_markov_chain(frame, states):
    transitions = [
        (n, (n + step) % states, 0.5) for n in range(states) for step in (1, 41)
    ]
    coefficients = np.eye(states)
    for state, next_state, probability in transitions:
        coefficients[state, next_state] -= 0.99 * probability

    values_df = solve_discounted_values(
        frame([(n, float(n)) for n in range(states)], "state bigint, reward double"),
        frame(transitions, "state bigint, next_state bigint, probability double"),
        0.99,
    )

    assert_same_rows(
        values_df.collect(), enumerate(np.linalg.solve(coefficients, np.arange(states)))
    )


@pytest.mark.parametrize(("most_words", "most_rows"), [(1 << 22, 10), (1, 400)])
def test_prefilter_has_no_false_negatives_at_any_bitmap_size(
    spark, most_words, most_rows
):
    candidate_ids = {
        n
        for (n,) in prefilter_by_keys(
            spark.range(2000), spark.range(10), most_words
        ).collect()
    }

    assert set(range(10)) <= candidate_ids and len(candidate_ids) <= most_rows
