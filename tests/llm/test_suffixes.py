"""The suffix array against sorted suffixes."""

import random

from hirescope.llm.suffixes import suffix_array


def test_equals_sorted_suffixes():
    rng = random.Random(3)
    for _ in range(1500):
        text = [rng.randrange(1, rng.choice([2, 3, 5, 40])) for _ in range(rng.randrange(0, 60))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:]), text


def test_long_repeats():
    text = [1, 2, 1, 1, 3] * 300 + [2] * 500 + [1, 2, 1, 1, 3] * 20 + [0]
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
