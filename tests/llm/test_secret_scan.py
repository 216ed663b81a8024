"""Tests for secret patterns and inferred formats. All credentials are synthetic."""

import math
import random
import string
from collections import Counter

import pytest

from kerbline.llm import automata


def test_state_merging_recovers_source_automaton():
    rng = random.Random(0)
    examples = Counter("x" + "ab" * int(rng.expovariate(0.5)) for _ in range(2_000))
    automaton = automata.infer_automaton(examples)
    repeat_prob = math.exp(-0.5)
    assert len(automaton.steps) == 3
    unseen_log_likelihood = automaton.log_likelihood("x" + "ab" * 40)
    assert unseen_log_likelihood == pytest.approx(
        math.log(repeat_prob**40 * (1 - repeat_prob)), rel=0.1
    )
    assert automaton.log_likelihood("xa") == automaton.log_likelihood("ab") == -math.inf
