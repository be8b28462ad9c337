"""The automaton against a search for every window, and the room it takes."""

import os
import pickle
import random
import subprocess
import sys

from funnelstar.llm.suffix_automaton import WindowAutomaton


def test_windows_of_random_items():
    rng = random.Random(4)
    for symbols, width in ((2, 3), (3, 4), (60, 2), (60, 3)):
        items = [(i, [rng.randrange(symbols) for _ in range(rng.choice([0, 1, 2, 9, 300]))]) for i in range(12)]
        automaton = pickle.loads(pickle.dumps(WindowAutomaton(items, width)))
        text = [rng.randrange(symbols) for _ in range(400)]
        hit, names = set(), set()
        for name, own in items:
            n = min(width, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(text) - n + 1):
                if tuple(text[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    names.add(name)
        spans, found = automaton.occurrences(text)
        assert found == names and {x for a, b in spans for x in range(a, b)} == hit


def test_room_for_a_large_benchmark():
    """400,000 words, about 2.4 MB of text with words as common as in prose, in a process of their own."""
    code = """
import numpy as np, resource, pickle
from funnelstar.llm.suffix_automaton import WindowAutomaton
words = np.minimum(np.random.default_rng(1).zipf(1.3, (2000, 200)), 50_000)
made = pickle.dumps(WindowAutomaton(enumerate(words), 13))
del words
print(len(made))
"""
    env = os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    size = int(subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True).stdout)
    assert size < 40 * 2**20
