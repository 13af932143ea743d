"""Probabilistic automata for string formats, learned by ALERGIA (Carrasco and Oncina, 1994).

Transitions are keyed by character class so the model generalises from a few examples. Each state
also counts individual characters, which distinguishes a fixed prefix from a random suffix.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable

# Groups of characters that formats treat as equivalent. Any other character is its own class.
_CHAR_CLASSES = [
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
]
CHAR_TO_CLASS = {char: group[0] for group in _CHAR_CLASSES for char in group}
_CLASS_SIZE = Counter(CHAR_TO_CLASS.values())

# End-of-string symbol.
END_SYMBOL = ""

# Total pseudocount of the uniform prior over the characters in a class.
_PRIOR_WEIGHT = 8


class _State:
    """An automaton state: character counts, class counts and outgoing transitions by class."""

    def __init__(self):
        self.letters = Counter()
        self.classes = Counter()
        self.after = {}


def _are_compatible(target: _State, candidate: _State, alpha: float) -> bool:
    """Check that two states and their successors have frequencies within the Hoeffding bound."""
    stack = [(target, candidate)]
    scale = math.sqrt(math.log(2 / alpha) / 2)
    while stack:
        left, right = stack.pop()
        m, n = left.classes.total(), right.classes.total()
        bound = scale * (m**-0.5 + n**-0.5)
        for counts_a, counts_b in (
            (left.classes, right.classes),
            (left.letters, right.letters),
        ):
            if bound < 1 and any(
                abs(counts_a[x] / m - counts_b[x] / n) > bound
                for x in {*counts_a, *counts_b}
            ):
                return False
        # If a state has too few observations to fail the test, so do its successors: skip them.
        if scale * n**-0.5 < 1:
            stack += [
                (left.after[x], state)
                for x, state in right.after.items()
                if x in left.after
            ]
    return True


def _merge_states(target: _State, source: _State) -> None:
    """Merge the subtree rooted at ``source`` into the automaton at ``target``, in place."""
    stack = [(target, source)]
    while stack:
        dst, src = stack.pop()
        dst.letters.update(src.letters)
        dst.classes.update(src.classes)
        for symbol, state in src.after.items():
            if dst.after.setdefault(symbol, state) is not state:
                stack.append((dst.after[symbol], state))


class Automaton:
    """A probabilistic automaton learned by merging the states of a prefix tree.

    The tree is given as (character class prefix, next character, count) tuples.
    """

    def __init__(
        self, prefix_tree: Iterable[tuple[str, str, int]], alpha: float = 0.05
    ):
        nodes = {"": _State()}
        for prefix, char, count in sorted(prefix_tree):
            symbol = CHAR_TO_CLASS.get(char, char)
            node = nodes[prefix]
            node.letters[char] += count
            node.classes[symbol] += count
            if char != END_SYMBOL:
                node.after[symbol] = nodes.setdefault(prefix + symbol, _State())

        # Red-blue state merging: merge the most frequent frontier (blue) state into the first
        # compatible retained (red) state, or promote it to red if there is none.
        red = {nodes[""]: 0}
        while frontier := [
            (s, x) for s in red for x, child in s.after.items() if child not in red
        ]:
            parent, symbol = max(frontier, key=lambda edge: edge[0].classes[edge[1]])
            state = parent.after[symbol]
            # A state with few observations is compatible with any state, so try its parent first.
            if target := next(
                (s for s in (parent, *red) if _are_compatible(s, state, alpha)), None
            ):
                parent.after[symbol] = target
                _merge_states(target, state)
            else:
                red[state] = len(red)
        self.states = [
            (
                s.letters,
                s.classes,
                s.classes.total(),
                {x: red[child] for x, child in s.after.items()},
            )
            for s in red
        ]

    def log_likelihood(self, text: str, unseen_log_prob: float = -math.inf) -> float:
        """Return the log2 probability of ``text``.

        A character class never observed in the current state contributes ``unseen_log_prob``.
        """
        log_prob, state = 0.0, 0
        for char in (*text, END_SYMBOL):
            char_counts, class_counts, total, transitions = self.states[state]
            symbol = CHAR_TO_CLASS.get(char, char)
            if count := class_counts.get(symbol):
                char_prob = (
                    char_counts.get(char, 0)
                    + _PRIOR_WEIGHT / _CLASS_SIZE.get(symbol, 1)
                ) / (count + _PRIOR_WEIGHT)
                log_prob = log_prob + math.log2(count / total * char_prob)
                state = transitions.get(symbol, state)
            elif (log_prob := log_prob + unseen_log_prob) == -math.inf:
                break
        return log_prob
