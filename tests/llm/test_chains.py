"""The lockstep recursions against enumerating all paths, and against one plain recursion per sequence."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from logweir.llm import chains
from logweir.llm.arrays import lengths_to_offsets


@pytest.mark.parametrize("section, width", [(1, 5), (2, 5), (3, 5), (512, 1)])
def test_matches_all_paths(monkeypatch, section, width):
    monkeypatch.setattr(chains, "_WIDE_ENOUGH", width)
    monkeypatch.setattr(chains, "_SECTION", section)
    draw = np.random.default_rng(1)
    bounds = lengths_to_offsets([0, 1, 7, 0, 2, 6, 3, 0])
    start = draw.random(3)
    transition = draw.random((3, 3))
    potentials = draw.random((3, bounds[-1]))
    totals = []
    marginals = np.zeros_like(potentials)
    starts = np.zeros(3)
    steps = np.zeros((3, 3))
    for first, stop in pairwise(bounds):
        places = np.arange(first, stop)
        paths = [np.array(path, int) for path in product(range(3), repeat=stop - first)]
        weights = [
            start[p[:1]].prod()
            * transition[p[:-1], p[1:]].prod()
            * potentials[p, places].prod()
            for p in paths
        ]
        totals.append(sum(weights))
        for path, weight in zip(paths, np.array(weights) / totals[-1]):
            marginals[path, places] += weight
            starts[path[:1]] += weight
            np.add.at(steps, (path[:-1], path[1:]), weight)

    found = chains.ForwardPass(start, transition, lambda at: potentials[:, at], bounds)
    assert found.log_weights == pytest.approx(np.log(totals))
    posterior = found.posterior()
    assert np.stack([posterior.of_state(state) for state in range(3)]) == pytest.approx(
        marginals
    )
    assert np.vstack([posterior.starts, posterior.transitions]) == pytest.approx(
        np.vstack([starts, steps])
    )


def test_a_long_sequence_does_not_underflow():
    draw = np.random.default_rng(2)
    start = draw.random(4)
    transition = draw.random((4, 4)) ** 9
    potentials = 1e-3 * draw.random((4, 5000)) ** 9
    forward = np.log(start * potentials[:, 0])
    for column in potentials.T[1:]:
        forward = np.logaddexp.reduce(forward[:, None] + np.log(transition)) + np.log(
            column
        )
    found = chains.ForwardPass(
        start, transition, lambda at: potentials[:, at], lengths_to_offsets([5000])
    )
    assert found.log_weights == pytest.approx([np.logaddexp.reduce(forward)], rel=1e-12)
    assert found.posterior().marginals.sum(axis=0) == pytest.approx(1)


def test_only_empty_sequences():
    found = chains.ForwardPass(
        np.ones(2),
        np.ones((2, 2)),
        lambda at: np.ones((2, len(at))),
        lengths_to_offsets([0, 0]),
    )
    assert found.log_weights.tolist() == [0, 0]
    assert (
        not found.posterior().starts.any() and not found.posterior().transitions.any()
    )
