"""Path analysis: event sequences and transitions within a session."""

from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import top_per_tenant
from tallyhouse.operators.timelines import with_lag_columns
from tallyhouse.policy import PURCHASE, SESSION_GAP
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import EVENT_KEY, USER_KEY

# GMRES restart length. For a tenant with fewer event names, GMRES acts as a direct solver.
_DIRECTIONS = 64
_TOLERANCE = 1e-15

_EVENT_NAME_KEY = ["tenant_id", "event_name"]


def top_event_paths(
    events: DataFrame, length: int = 3, k: int = 5, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each tenant's ``k`` most common in-session paths of ``length`` consecutive events."""
    step_cols = [f"step{i}" for i in range(1, length + 1)]
    paths = (
        _build_event_ngrams(events, step_cols, gap)
        .dropna(subset=step_cols)
        .groupBy("tenant_id", *step_cols)
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    return top_per_tenant(paths, "occurrences", k)


def count_transitions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count transitions from ``previous`` (null at session start) to ``event_name`` per tenant."""
    bigrams = _build_event_ngrams(events, ["previous", "event_name"], gap)
    return bigrams.groupBy(*_EVENT_NAME_KEY, "previous").agg(
        F.count("*").alias("steps")
    )


def reach_probability(
    events: DataFrame, goal: str = PURCHASE, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the probability that a session reaches ``goal`` from each event name.

    Each tenant's observed transitions form an absorbing Markov chain with event names as states.
    Spark counts the transitions between different states, and each tenant's chain is solved as one
    sparse linear system. Memory use scales with the number of distinct transitions, not with the
    event count or the square of the state count.
    """
    counts = ScratchDir(events.sparkSession).keep(count_transitions(events, gap))
    # Self-loops only delay absorption, so exclude them from the transition probabilities.
    is_self_loop = F.col("previous").eqNullSafe(F.col("event_name"))
    totals = counts.groupBy(*_EVENT_NAME_KEY).agg(
        F.sum("steps").alias("event_count"),
        F.sum(F.when(~is_self_loop, F.col("steps"))).alias("departures"),
    )
    transitions = counts.where((F.col("previous") != goal) & ~is_self_loop).join(
        totals.withColumnRenamed("event_name", "previous"), ["tenant_id", "previous"]
    )
    probability = F.coalesce(
        "probability", (F.col("event_name") == goal).cast("double")
    )
    return totals.join(
        _solve_markov_chains(transitions, goal), _EVENT_NAME_KEY, "left"
    ).select(*_EVENT_NAME_KEY, "event_count", probability.alias("probability"))


def _build_event_ngrams(
    events: DataFrame, step_cols: list[str], gap: timedelta
) -> DataFrame:
    """Return the n-gram of event names ending at each event, oldest first.

    A step is null if a session boundary falls between it and the next step.
    """
    max_lag = len(step_cols) - 1
    lagged = with_lag_columns(
        events.select(*USER_KEY, *EVENT_KEY, "event_name"),
        USER_KEY,
        ["event_time", "event_name"],
        max_lag,
        reach=max_lag * gap,
    ).withColumnRenamed("event_time", "event_time_0")
    previous_names = [
        F.when(
            F.col(f"event_time_{lag - 1}") - F.col(f"event_time_{lag}") <= F.lit(gap),
            F.col(f"event_name_{lag}"),
        )
        for lag in range(max_lag, 0, -1)
    ]
    return lagged.select(*USER_KEY, *previous_names, "event_name").toDF(
        *USER_KEY, *step_cols
    )


def _solve_markov_chains(transitions: DataFrame, goal: str) -> DataFrame:
    """Compute each state's absorption ``probability``, omitting any that cannot reach ``goal``."""

    def find_states_reaching_goal(pdf: pd.DataFrame) -> pd.Index:
        predecessors = pdf.groupby("event_name")["previous"].agg(list).to_dict()
        visited, frontier = set(), {goal}
        while frontier:
            frontier = {
                src for state in frontier for src in predecessors.get(state, ())
            } - visited
            visited |= frontier
        return pd.Index(sorted(visited), dtype=object)

    def solve_gmres(matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray):
        """Run restarted GMRES (Saad and Schultz, 1986) to the limit of floating-point precision."""
        solution = np.zeros_like(rhs)
        residual = rhs
        prev_norm = np.inf
        while (
            _TOLERANCE * np.linalg.norm(rhs)
            < (norm := np.linalg.norm(residual))
            < prev_norm
        ):
            basis, products = [residual / norm], []
            while len(products) < len(basis):
                products.append(direction := matvec(basis[-1]))
                for basis_vector in basis * 2:
                    direction = direction - (basis_vector @ direction) * basis_vector
                direction_norm = np.linalg.norm(direction)
                if (
                    len(basis) < min(_DIRECTIONS, len(rhs))
                    and direction_norm > _TOLERANCE
                ):
                    basis.append(direction / direction_norm)
            solution = (
                solution + np.linalg.lstsq(np.transpose(products), residual)[0] @ basis
            )
            residual, prev_norm = rhs - matvec(solution), norm
        return solution

    def solve_tenant(pdf: pd.DataFrame) -> pd.DataFrame:
        tenant_id = pdf["tenant_id"].iloc[0]
        states = find_states_reaching_goal(pdf)
        pdf = pdf[pdf["previous"].isin(states)].sort_values(["previous", "event_name"])
        src, dst = (
            states.get_indexer(pdf[column]) for column in ("previous", "event_name")
        )
        prob = (pdf["steps"] / pdf["departures"]).to_numpy()
        transient_prob = prob * (dst >= 0)
        goal_prob = prob * (pdf["event_name"] == goal).to_numpy()
        # This scaling makes the system positive definite, so restarted GMRES cannot stagnate.
        scale = np.zeros(len(states))
        scale[src] = np.sqrt(pdf["departures"])

        def matvec(scaled: np.ndarray) -> np.ndarray:
            return scaled - scale * np.bincount(
                src, transient_prob * (scaled / scale)[dst]
            )

        reach_prob = solve_gmres(matvec, scale * np.bincount(src, goal_prob)) / scale
        return pd.DataFrame(
            {
                "tenant_id": tenant_id,
                "event_name": states,
                "probability": reach_prob.clip(0, 1),
            }
        )

    schema = "tenant_id string, event_name string, probability double"
    return transitions.groupBy("tenant_id").applyInPandas(solve_tenant, schema)
