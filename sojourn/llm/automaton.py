"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA" (2024).
Construction starts from a single state with a self-loop for each byte. Each merge ``u v``, in
order, adds an arc ``uv`` parallel to every path ``u``, ``v``, and a copy of the target state of
``u`` with its ``v`` arc removed.

All arcs for a token share a target state, and most states have most arcs. The transition table
therefore stores one target per token and the excluded label ranges per state. A merged token's
label is allocated from its left part's range, so exactly the states with ``u`` also get ``uv``.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

# Sorted bounds of the half-open label ranges for which a state has no arc.
State = Sequence[int]
START: State = array("I")

# Sentinel for the end-of-word suffix; it is not in the byte alphabet.
_WORD_END = " "

# Prefix length used to bound token length, which prunes most long arcs before lookup.
_LOOKAHEAD = 4


class Arc(NamedTuple):
    """The transition table entry shared by all arcs for one token."""

    token_id: int
    label: int
    target: State


def has_arc(state: State, label: int) -> bool:
    """Return whether ``state`` has an outgoing arc for ``label``."""
    return not bisect_right(state, label) & 1


def _remove_label_range(state: State, low: int, high: int) -> State:
    """Return a copy of ``state`` that excludes the labels in ``[low, high)``."""
    first = bisect_left(state, low)
    last = bisect_right(state, high)
    bounds = [bound for bound, index in ((low, first), (high, last)) if index % 2 == 0]
    return state[:first] + array("I", bounds) + state[last:]


def _compile_arcs(
    vocab: Mapping[str, int], merges: Sequence[tuple[str, str]]
) -> dict[str, Arc]:
    """Build the transition table by applying merges in order, omitting unreachable tokens."""
    n_extensions = Counter()
    for left, right in reversed(merges):
        n_extensions[left] += 1 + n_extensions[left + right]

    # Each token reserves the label range [low, high). The last label is its own; the rest are for
    # the tokens that later merges build by extending it.
    low, high, targets, n_labels = {}, {}, {}, 0
    for symbol in (token for token in vocab if len(token.removesuffix(_WORD_END)) == 1):
        low[symbol], targets[symbol] = n_labels, START
        n_labels = high[symbol] = n_labels + 1 + n_extensions[symbol]

    for left, right in merges:
        merged = left + right
        if left not in low or right not in low or merged in low:
            raise ValueError(
                f"the merge {left!r} {right!r} is out of order or repeats a token"
            )
        excluded_range = low[right], high[right]
        low[merged] = low[left]
        low[left] = high[merged] = low[left] + 1 + n_extensions[merged]
        if (
            left in targets
            and right in targets
            and has_arc(targets[left], high[right] - 1)
        ):
            targets[merged] = targets[right]
            targets[left] = _remove_label_range(targets[left], *excluded_range)
    return {
        token: Arc(vocab[token], high[token] - 1, state)
        for token, state in targets.items()
    }


class MergeAutomaton:
    """A BPE automaton compiled from the ``model`` section of a tokenizer file.

    Attributes:
        arcs: Transition table keyed by token text.
    """

    def __init__(self, model: Mapping):
        suffix = model.get("end_of_word_suffix") or ""
        self._word_end = _WORD_END if suffix else ""

        def replace_suffix(token: str) -> str:
            return (
                token.removesuffix(suffix) + self._word_end
                if token.endswith(suffix)
                else token
            )

        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.arcs = _compile_arcs(
            {
                replace_suffix(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [(replace_suffix(left), replace_suffix(right)) for left, right in merges],
        )
        self._longest = {
            token[:_LOOKAHEAD]: len(token) for token in sorted(self.arcs, key=len)
        }

    def encode(self, word: str) -> list[int]:
        """Return the token ids along the unique path that matches ``word``.

        Tries the longest match first and backtracks on failure. At most one path reaches each
        position, so no position is entered twice and the run time is linear in the word length.
        """
        word += self._word_end
        get_arc = self.arcs.get
        get_max_len = self._longest.get
        size = len(word)
        start, state, path = 0, START, []
        while start < size:
            end = min(
                size,
                start + get_max_len(word[start : start + _LOOKAHEAD], _LOOKAHEAD - 1),
            )
            while (arc := get_arc(word[start:end])) is None or not has_arc(
                state, arc.label
            ):
                end -= 1
                while end == start:
                    start, state, _ = path.pop()
                    end -= 1
            path.append((start, state, arc.token_id))
            start, state = end, arc.target
        return [token_id for _, _, token_id in path]
