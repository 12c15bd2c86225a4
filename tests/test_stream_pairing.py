"""The streaming pair function against a plain queue and stack."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linewise.streaming.detector import match_sequence


def brute(opened, seq, policy):
    stack, pairs = list(opened), []
    for io, t in seq:
        if io == "X":
            stack.append(t)
        elif stack:
            pairs.append((stack.pop(0) if policy == "fifo" else stack.pop(), t))
    return sorted(pairs), stack


@pytest.mark.parametrize("policy", ["fifo", "lifo"])
def test_match_sequence_equals_queue_and_stack(policy):
    rng = random.Random(5)
    for _ in range(300):
        opened = sorted(rng.sample(range(0, 50), rng.randint(0, 4)))
        seq = [(rng.choice("XY"), 100 + i) for i in range(rng.randint(0, 30))]
        io = np.array([a for a, _ in seq], dtype=object)
        t = np.array([b for _, b in seq], dtype="int64")
        x, y, still = match_sequence(opened, io, t, policy)
        want_pairs, want_open = brute(opened, seq, policy)
        assert sorted(zip(x.tolist(), y.tolist())) == want_pairs
        assert still == want_open
