"""Estimate how many guesses an attacker who knows common patterns needs to crack a password.

Based on Wheeler's low-budget password strength estimation (USENIX Security 2016). Costs are log10
of the number of guesses, so they are additive across consecutive segments.
"""

import re
from collections.abc import Iterable, Iterator
from math import inf, log10
from typing import NamedTuple

# Passwords ranked ahead of all other words, in roughly descending order of frequency.
COMMON_PASSWORDS = (
    "password admin welcome letmein iloveyou monkey dragon login master secret root test guest "
    "hello football baseball sunshine princess shadow superman trustno hunter summer winter"
).split()

# Per-segment penalty for choosing one of the five pattern types.
SEGMENT_COST = log10(5)

MAX_WORD = 24
MAX_WALK = 24
MAX_REPEATED_UNIT = 12

# US keyboard rows, unshifted and shifted. Each row is offset half a key right of the one above.
_KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
_KEYS = {
    key: (row, column, shifted)
    for row, layers in enumerate(_KEYBOARD)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
    if key != " "
}
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Digits and symbols commonly substituted for letters.
_LEET_SUBSTITUTIONS = dict(zip("4@31!05$7", "aaeiiosst"))

_YEAR_COUNT = 150
_YEAR = r"(19\d\d|20[0-4]\d)"
_MONTH = "(0[1-9]|1[0-2])"
_DAY = r"(0[1-9]|[12]\d|3[01])"
_DATE_ORDERS = ("{y}{s}{m}{s}{d}", "{d}{s}{m}{s}{y}", "{m}{s}{d}{s}{y}")
_DATE_SEPARATORS = ("", "-", "/", r"\.", "_")
_DATE = re.compile(
    "|".join(
        order.format(y=rf"({_YEAR}|\d\d)", m=_MONTH, d=_DAY, s=separator)
        for order in _DATE_ORDERS
        for separator in _DATE_SEPARATORS
    ),
    re.ASCII,
)


class Segment(NamedTuple):
    """A span ``start:end`` of a value, with the pattern it matches and its guess cost."""

    pattern: str
    start: int
    end: int
    cost: float


class GuessCostEstimator:
    """Estimates guess cost from a ranked dictionary: common passwords, then ``words`` in order."""

    def __init__(self, words: Iterable[str] = ()):
        ranked_words = dict.fromkeys([*COMMON_PASSWORDS, *words])
        self._ranks = {word: rank for rank, word in enumerate(ranked_words, 1)}

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum guess cost of ``value`` and its segmentation, in linear time."""
        by_end: dict[int, list[Segment]] = {}
        for segment in self.matches(value):
            by_end.setdefault(segment.end, []).append(segment)
        cost_per_char = brute_force_cost(value)
        min_costs, backpointers = [0.0], [None]
        # Track the lowest-cost start position so far for a brute-force segment.
        brute_start, brute_cost = 0, inf
        for end in range(1, len(value) + 1):
            if min_costs[-1] < brute_cost:
                brute_start, brute_cost = end - 1, min_costs[-1]
            brute_cost += cost_per_char
            brute_segment = Segment(
                "brute_force", brute_start, end, (end - brute_start) * cost_per_char
            )
            best = min(
                [*by_end.get(end, ()), brute_segment],
                key=lambda s: min_costs[s.start] + s.cost,
            )
            min_costs.append(min_costs[best.start] + best.cost + SEGMENT_COST)
            backpointers.append(best)
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return min_costs[-1], segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield every dictionary word, date, repeat and keyboard walk in ``value``."""
        yield from self._words(value)
        yield from _find_dates(value)
        yield from self._repeats(value)
        yield from _find_keyboard_walks(value)

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = "".join(
            _LEET_SUBSTITUTIONS.get(char, char.lower()[0]) for char in value
        )
        for start in range(len(value)):
            for end in range(start + 2, min(start + MAX_WORD, len(value)) + 1):
                if rank := self._ranks.get(normalized[start:end]):
                    word = value[start:end]
                    case_changes = 1 if word.isupper() else sum(map(str.isupper, word))
                    changes = case_changes + sum(
                        char in _LEET_SUBSTITUTIONS for char in word
                    )
                    yield Segment("word", start, end, log10(rank) + changes * log10(2))

    def _repeats(self, value: str) -> Iterator[Segment]:
        for size in range(1, min(MAX_REPEATED_UNIT, len(value) // 2) + 1):
            for match in re.finditer(rf"(.{{{size}}})\1+", value, re.DOTALL):
                cost = (
                    self.cheapest(match[1])[0]
                    - SEGMENT_COST
                    + log10(len(match[0]) / size)
                )
                yield Segment("repeat", *match.span(), cost)


def brute_force_cost(value: str) -> float:
    """Return the brute-force cost per character, given the character classes in ``value``."""
    classes = ((26, "[a-z]"), (26, "[A-Z]"), (10, "[0-9]"), (33, "[^a-zA-Z0-9]"))
    return log10(
        max(sum(size for size, pattern in classes if re.search(pattern, value)), 1)
    )


def _find_dates(value: str) -> Iterator[Segment]:
    for match in re.finditer(r"(?=[0-9]{2})", value):
        start = match.start()
        if re.fullmatch(_YEAR, value[start : start + 4], re.ASCII):
            yield Segment("date", start, start + 4, log10(_YEAR_COUNT))
        for end in range(start + 6, min(start + 10, len(value)) + 1, 2):
            if _DATE.fullmatch(value, start, end):
                n_formats = 1 if value[start:end].isdigit() else len(_DATE_SEPARATORS)
                yield Segment("date", start, end, log10(365 * _YEAR_COUNT * n_formats))


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks, scored by starting key, length, direction changes and shift toggles."""
    keys = [_KEYS.get(char) for char in value]
    for start, key in enumerate(keys):
        cost, direction = log10(len(_KEYS)), None
        for end in range(start + 2, min(start + MAX_WALK, len(value)) + 1):
            next_key = keys[end - 1]
            step = key and next_key and (next_key[0] - key[0], next_key[1] - key[1])
            if step not in _NEIGHBOUR_OFFSETS:
                break
            cost += (step != direction) * log10(len(_NEIGHBOUR_OFFSETS))
            cost += (next_key[2] != key[2]) * log10(2)
            key, direction = next_key, step
            if end - start >= 3:
                yield Segment("keyboard", start, end, cost + log10(end - start))
