"""Test removal effects against a reference that re-solves the Markov chain without each channel."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.chains import removal_effects
from tallyhouse.sessions.attribution import markov_channel_attribution
from tests.comparing import assert_rows, run_sql

START = object()
CONVERSION = object()
LOSS = object()


def load_journeys(source):
    journeys = defaultdict(lambda: [START])
    touches = run_sql(
        source, "SELECT userid, channel, paid FROM ${touches} ORDER BY userid, seq"
    )
    for user_id, channel, paid in touches.fetchall():
        if journeys[user_id][-1] is not CONVERSION:
            journeys[user_id] += [channel, CONVERSION] if paid else [channel]
    return [
        path if path[-1] is CONVERSION else [*path, LOSS] for path in journeys.values()
    ]


def compute_conversion_probability(transitions, avoiding):
    """Return the probability of converting from START without visiting the state `avoiding`."""
    states = list(
        {state for transition in transitions for state in transition} | {CONVERSION}
    )
    counts = np.array([[transitions[src, dst] for dst in states] for src in states])
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    transition_matrix[[state == avoiding for state in states]] = 0
    is_conversion = [state is CONVERSION for state in states]
    return np.linalg.solve(np.eye(len(states)) - transition_matrix, is_conversion)[
        states.index(START)
    ]


def compute_reference_attribution(source):
    journeys = load_journeys(source)
    transitions = Counter(
        transition for path in journeys for transition in pairwise(path)
    )
    baseline = compute_conversion_probability(transitions, avoiding=LOSS)
    journey_counts = Counter(
        channel for path in journeys for channel in set(path[1:-1])
    )
    return [
        (
            channel,
            count,
            float(1 - compute_conversion_probability(transitions, channel) / baseline),
        )
        for channel, count in journey_counts.items()
    ]


def test_attribution_matches_reference_on_sample_data(spark, sample):
    assert_rows(
        markov_channel_attribution(spark, sample), compute_reference_attribution(sample)
    )


def test_attribution_matches_reference_on_edge_cases_with_skew_handling(
    spark, awkward, as_if_large
):
    assert_rows(
        markov_channel_attribution(spark, awkward),
        compute_reference_attribution(awkward),
    )


def test_attribution_is_empty_for_empty_input(spark, empty):
    assert markov_channel_attribution(spark, empty).isEmpty()


def collect_removal_effects(spark, transitions):
    counts_df = spark.createDataFrame(
        transitions, "state string, target string, count bigint"
    )
    return dict(removal_effects(counts_df, F.lit("start"), F.lit("win")).collect())


def test_removal_effects_with_self_loop_and_non_converting_state(spark):
    transitions = [
        *[("start", "ads", 2), ("start", "mail", 1), ("start", "dead end", 1)],
        *[("ads", "ads", 1), ("ads", "mail", 2), ("ads", "win", 2)],
        *[("mail", "win", 1), ("mail", "lose", 1), ("dead end", "lose", 1)],
    ]
    effects = collect_removal_effects(spark, transitions)
    assert effects == pytest.approx(
        {"start": 1, "ads": 0.75, "mail": 0.5, "dead end": 0}
    )
    assert effects["dead end"] == 0


def test_removal_effects_are_zero_without_conversions(spark):
    transitions = [("start", "ads", 3), ("ads", "lose", 3)]
    assert collect_removal_effects(spark, transitions) == {"start": 0, "ads": 0}


def test_removal_effects_match_fixed_point_iteration_on_large_chain(spark):
    num_states, rng = 2000, np.random.default_rng(0)
    names = ["start", *map(str, range(1, num_states)), "win", "lose"]
    successors = [
        rng.choice(num_states - 1, 4, replace=False) + 1 for _ in range(num_states)
    ]
    targets = np.column_stack(
        [successors, rng.choice([num_states, num_states + 1], num_states)]
    )
    counts = rng.integers(1, 9, targets.shape)
    transitions = [
        (names[i], names[targets[i, j]], int(n)) for (i, j), n in np.ndenumerate(counts)
    ]

    def iterate_conversion_probability(avoiding):
        probs = np.eye(1, num_states + 2, num_states)[0]
        for _ in range(400):
            probs[:num_states] = (counts * probs[targets]).sum(axis=1) / counts.sum(
                axis=1
            )
            probs[avoiding] = 0
        return probs[0]

    effects = collect_removal_effects(spark, transitions)
    baseline = iterate_conversion_probability(num_states + 1)
    assert len(effects) == num_states
    for state in [*targets[0, :4], *range(1, num_states, 100)]:
        assert effects[names[state]] == pytest.approx(
            1 - iterate_conversion_probability(state) / baseline, abs=1e-12
        )


def test_removal_effects_with_long_path_and_nearly_absorbing_cycle(spark):
    path = ["start", *map(str, range(100)), "ping"]
    transitions = [(src, dst, 1) for src, dst in pairwise(path)]
    transitions += [
        ("ping", "pong", 10**6),
        ("pong", "ping", 10**6),
        ("pong", "win", 1),
    ]
    assert collect_removal_effects(spark, transitions) == pytest.approx(
        dict.fromkeys([*path, "pong"], 1.0)
    )
