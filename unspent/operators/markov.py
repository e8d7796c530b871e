"""Compute the state values of a Markov reward process."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.sources.scratch import materialise

_TOLERANCE = 1e-13


def solve_discounted_values(
    rewards: DataFrame, transitions: DataFrame, discount: float
) -> DataFrame:
    """Solve ``value = reward + discount * sum(probability * value of next_state)``.

    Each iteration substitutes this Bellman equation into itself, doubling the horizon, until the
    remaining weight is negligible. A discount of 0.99 needs at most twelve iterations.

    Args:
        rewards: ``state`` (bigint) and ``reward``, one row per state.
        transitions: ``state``, ``next_state`` and ``probability``, one row per pair. A next state
            missing from ``rewards`` has value 0.

    Returns:
        A DataFrame with ``state`` and ``value`` columns.
    """
    if not 0 <= discount < 1:
        raise ValueError("discount must be at least 0 and below 1")
    valid_transitions = transitions.join(
        rewards.selectExpr("state AS next_state"), "next_state", "left_semi"
    )
    edges = valid_transitions.select(
        "state", "next_state", (F.col("probability") * discount).alias("weight")
    )
    # A null next_state marks the constant term of a state's equation.
    terms = materialise(edges.union(rewards.selectExpr("state", "NULL", "reward")))

    remaining_weight = F.expr("coalesce(sum(weight), 0)")
    while (edges := terms.filter("next_state IS NOT NULL")).agg(
        remaining_weight
    ).first()[0] > _TOLERANCE:
        substituted = (
            edges.toDF("state", "via", "share")
            .join(terms.toDF("via", "next_state", "weight"), "via")
            .selectExpr("state", "next_state", "share * weight AS weight")
        )
        terms = materialise(
            substituted.union(terms.filter("next_state IS NULL"))
            .groupBy("state", "next_state")
            .agg(F.sum("weight").alias("weight"))
        )
    return terms.filter("next_state IS NULL").selectExpr("state", "weight AS value")
