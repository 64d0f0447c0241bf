"""Removal effects in an absorbing Markov chain.

The fraction of successful walks that visit a state is the probability of reaching it from the
start, times the probability of reaching the goal from it, divided by the overall success
probability. Each term is an absorption probability, obtained by solving a sparse linear system with
matrix-vector products (GMRES; Saad and Schultz, 1986). States are partitioned across tasks, and the
transition counts are replicated to every task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import explode_salts
from tallyhouse.settings import SHUFFLE_PARTITIONS
from tallyhouse.shipping import ship_library

# Residuals below this fraction of the solution norm are treated as rounding error.
_TOLERANCE = 1e-14
_INITIAL_KRYLOV_DIMENSION = 16


def removal_effects(transitions: DataFrame, start: Column, goal: Column) -> DataFrame:
    """Compute the fraction of walks from `start` to `goal` that visit each transient `state`.

    `transitions` holds the observed `count` for each (`state`, `target`) pair, one row per pair,
    and must fit in one task's memory. Every walk must be able to reach `goal` or another absorbing
    state. `removal_effect` is exactly 0 for states from which the goal is unreachable.
    """
    spark = transitions.sparkSession
    ship_library(spark)
    num_tasks = SHUFFLE_PARTITIONS.get(spark)
    replicated = transitions.select(
        F.to_json(F.array("state")).alias("state"),
        F.to_json(F.array("target")).alias("target"),
        "count",
        F.col("state").eqNullSafe(start).alias("from_start"),
        F.col("target").eqNullSafe(goal).alias("to_goal"),
        explode_salts(F.lit(num_tasks)).alias("task"),
    )
    effects = (
        replicated.repartition(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            lambda group: _compute_task_effects(group, num_tasks),
            "state string, removal_effect double",
        )
    )
    state = F.from_json(
        "state", transitions.select(F.array("state")).schema[0].dataType
    )[0]
    return effects.withColumn("state", state)


def _compute_task_effects(transitions: pa.Table, num_tasks: int) -> pa.Table:
    """Compute removal effects for the states assigned to one task."""
    transitions = transitions.sort_by([("state", "ascending"), ("target", "ascending")])
    states = transitions["state"].unique()
    sources, targets = (
        pc.index_in(transitions[column], states).fill_null(-1).to_numpy()
        for column in ("state", "target")
    )
    counts = transitions["count"].to_numpy()
    transition_probs = counts / np.bincount(sources, counts)[sources]

    def compute_hitting_probs(mask: np.ndarray) -> np.ndarray:
        """Return, for each starting state, the probability of ever taking a transition in `mask`."""
        transient_probs = np.where(mask | (targets < 0), 0.0, transition_probs)
        return _solve_linear_system(
            lambda x: x - np.bincount(sources, transient_probs * x[targets]),
            np.bincount(sources, transition_probs * mask),
        )

    is_start = np.bincount(sources, transitions["from_start"].to_numpy()) > 0
    success_probs = compute_hitting_probs(transitions["to_goal"].to_numpy())
    overall_success_prob = success_probs[is_start].sum()
    assigned_states = np.arange(transitions["task"][0].as_py(), len(states), num_tasks)
    effects = np.zeros(len(assigned_states))
    for i, state in enumerate(assigned_states):
        if overall_success_prob and success_probs[state]:
            visit_prob = (
                1.0
                if is_start[state]
                else compute_hitting_probs(targets == state)[is_start].sum()
            )
            effects[i] = visit_prob * success_probs[state] / overall_success_prob
    return pa.table(
        {"state": states.take(assigned_states), "removal_effect": effects.clip(0, 1)}
    )


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` with GMRES, doubling the Krylov dimension on each restart."""
    solution = np.zeros(len(rhs))
    residual = rhs
    krylov_dim = _INITIAL_KRYLOV_DIMENSION
    while (residual_norm := np.linalg.norm(residual)) > _TOLERANCE * np.linalg.norm(
        solution
    ):
        basis = np.zeros((krylov_dim + 1, len(rhs)))
        hessenberg = np.zeros((krylov_dim + 1, krylov_dim))
        basis[0] = residual / residual_norm
        for k in range(1, krylov_dim + 1):
            vector = matvec(basis[k - 1])
            for _ in range(2):
                projections = basis[:k] @ vector
                hessenberg[:k, k - 1] += projections
                vector -= projections @ basis[:k]
            hessenberg[k, k - 1] = np.linalg.norm(vector)
            if hessenberg[k, k - 1] < _TOLERANCE:
                break
            basis[k] = vector / hessenberg[k, k - 1]
        projected_residual = np.eye(1, k + 1)[0] * residual_norm
        solution += (
            np.linalg.lstsq(hessenberg[: k + 1, :k], projected_residual)[0] @ basis[:k]
        )
        if krylov_dim >= 2 * len(rhs):
            break
        residual = rhs - matvec(solution)
        krylov_dim = 2 * krylov_dim
    return solution
