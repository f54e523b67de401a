"""Test secret detection rules against reference regexes, and learned formats on unseen credentials.

All credentials in this module are fake.
"""

import random
import re
import string

import pytest

from tabwright.llm.automata import END, infer_automaton
from tests.llm.corpora import corpus, sha256

ALPHANUMERIC = string.ascii_letters + string.digits
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = (
    ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def expected_secret_spans(text):
    spans = (
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


def generate_fake_key(rng, prefix="zq_live_"):
    return prefix + "".join(rng.choices(ALPHANUMERIC, k=24))


def test_state_merging_preserves_fixed_prefix_and_generalizes_random_suffix():
    rng = random.Random(7)
    automaton = infer_automaton(
        [generate_fake_key(rng) for _ in range(300)], ALPHANUMERIC + "_"
    )
    assert len(automaton.steps) < 15
    for transitions in automaton.steps:
        assert END in transitions and sum(
            2**log2_prob for _, log2_prob in transitions.values()
        ) == pytest.approx(1)
    unseen_key = generate_fake_key(rng)
    assert (
        automaton.log2_likelihood(unseen_key)
        > automaton.log2_likelihood(unseen_key[::-1]) + 40
    )
