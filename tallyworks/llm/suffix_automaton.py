"""A word-level suffix automaton for finding the longest match ending at each word of a text.

Based on Blumer et al., "The smallest automaton recognizing the subwords of a text" (TCS 1985).
"""

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np

from tallyworks.llm.blocks import pack_records, unpack_records


def build_automaton(words: Iterable[bytes]) -> tuple[bytes, bytes, bytes]:
    """Build the automaton for ``words`` and return its packed alphabet, states and transitions.

    Words must not contain spaces. The empty word separates passages, as it never occurs in a text.
    """
    alphabet: dict[bytes, int] = {}
    transitions: list[dict[int, int]] = [{}]
    suffix_link, depth, first_end = [-1], [0], [0]
    last = 0
    for position, word in enumerate(words):
        symbol = alphabet.setdefault(word, len(alphabet))
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        depth.append(position + 1)
        first_end.append(position)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if depth[target] == depth[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_link.append(suffix_link[target])
        depth.append(depth[state] + 1)
        first_end.append(first_end[target])
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_link[state]
    suffix_link[0] = 0
    transition_columns = [
        np.repeat(
            np.arange(len(transitions), dtype=np.uint64), list(map(len, transitions))
        ),
        np.fromiter(chain.from_iterable(transitions), np.uint64),
        np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.uint64),
    ]
    states = np.array([suffix_link, depth, first_end], np.uint64)
    return (
        b" ".join(alphabet),
        pack_records(states),
        pack_records(np.vstack(transition_columns)),
    )


class SuffixAutomaton:
    """The output of ``build_automaton``, unpacked for matching."""

    def __init__(self, alphabet: bytes, states: bytes, transitions: bytes):
        self._link, self._depth, self._first_end = unpack_records(states).tolist()
        num_states = len(self._link)
        self._symbols = {
            word: index * num_states for index, word in enumerate(alphabet.split(b" "))
        }
        source, symbol, target = unpack_records(transitions)
        self._moves = dict(
            zip((symbol * num_states + source).tolist(), target.tolist())
        )

    def matching_statistics(
        self, words: Sequence[bytes], prefix_length: int
    ) -> list[int]:
        """Return the length of the longest match ending at each word.

        Only matches within the first ``prefix_length`` words of the indexed text are considered.
        """
        transitions = self._moves
        suffix_link = self._link
        depth = self._depth
        first_end = self._first_end
        lengths = []
        state = length = 0
        for symbol in map(self._symbols.get, words):
            while True:
                target = None if symbol is None else transitions.get(symbol + state)
                if target is not None and first_end[target] < prefix_length:
                    state, length = target, length + 1
                    break
                if state == 0:
                    break
                state = suffix_link[state]
                length = depth[state]
            lengths.append(length)
        return lengths
