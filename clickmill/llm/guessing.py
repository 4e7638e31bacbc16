"""Password strength estimation in bits, based on zxcvbn (Wheeler, 2016).

Models an attacker who combines dictionary words, dates, repeats and keyboard walks, and falls back
to brute force where no pattern matches. A value is scored by its minimum-cost segmentation into
such matches. Pattern length is bounded, so the search is linear in the length of the value.
"""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Common passwords and placeholder words, in roughly descending order of frequency.
COMMON_WORDS = tuple("""
    password admin secret test example changeme default user root pass your here key token api
    none null true false empty redacted hidden placeholder sample dummy demo todo required
    welcome login letmein iloveyou monkey dragon master hello love guest change this my the new
    access private string value name insert enter replace unknown incorrect invalid undefined
    football baseball sunshine princess shadow superman batman freedom whatever trustno hunter
    summer winter spring autumn michael charlie jordan computer internet database server local
    """.split())

# US keyboard rows, unshifted and shifted. Each row is offset by half a key from the one above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")

# Common leetspeak characters and the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Separators allowed between the words of a passphrase.
WORD_SEPARATORS = (" ", "-", ".", "_")

MAX_PATTERN_CHARS = 32

# Extra cost per pattern, since the attacker must also guess which pattern type comes next.
PATTERN_BITS = 2.0

_KEY_POSITIONS = {
    key: (row_index, col_index)
    for rows in (KEYBOARD_ROWS, SHIFTED_ROWS)
    for row_index, row in enumerate(rows)
    for col_index, key in enumerate(row)
}
_SHIFTED_CHARS = frozenset("".join(SHIFTED_ROWS))
_ADJACENT_KEY_OFFSETS = frozenset([(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)])
_MIN_WALK_KEYS = 3

_YEAR = "(?:19|20)[0-9][0-9]"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_N_YEARS, _N_DAYS, _N_DATE_STYLES = 200, 366, 12
_DATE_PATTERNS = (
    (re.compile(_YEAR), _N_YEARS),
    *(
        (
            re.compile(rf"{first}([-./]?){second}\1{third}"),
            _N_YEARS * _N_DAYS * _N_DATE_STYLES,
        )
        for first, second, third in (
            (_YEAR, _MONTH, _DAY),
            (_DAY, _MONTH, _YEAR),
            (_MONTH, _DAY, _YEAR),
        )
    ),
)
_REPEAT_PATTERN = re.compile(r"(.+?)\1+", re.DOTALL)


class PatternMatch(NamedTuple):
    """A matched span of a value, with its pattern type and cost in bits."""

    kind: str
    start: int
    end: int
    bits: float


class GuessEstimator:
    """Estimates password strength against an attacker who tries `words` in the given order."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        normalized_words = dict.fromkeys(
            "".join(map(_normalize_character, word)) for word in words
        )
        self._ranks = {
            word: rank for rank, word in enumerate(normalized_words, start=1)
        }
        self._prefixes = {
            word[:n] for word in normalized_words for n in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return log2 of the estimated number of guesses needed to find `value`."""
        return math.fsum(match.bits for match in self.cheapest_parts(value))

    def cheapest_parts(self, value: str) -> list[PatternMatch]:
        """Return the minimum-cost segmentation. Each brute-force character is a separate match."""
        costs = [0.0] + [math.inf] * len(value)
        best_match_by_end: dict[int, PatternMatch] = {}
        for start in range(len(value)):
            for match in self.parts_from(value, start):
                if costs[start] + match.bits < costs[match.end]:
                    costs[match.end], best_match_by_end[match.end] = (
                        costs[start] + match.bits,
                        match,
                    )
        matches, end = [], len(value)
        while end:
            matches.append(best_match_by_end[end])
            end = best_match_by_end[end].start
        return matches[::-1]

    def parts_from(self, value: str, start: int) -> Iterator[PatternMatch]:
        """Yield every candidate match that begins at `start`."""
        lookahead = value[start : start + MAX_PATTERN_CHARS]
        yield PatternMatch(
            "brute force", start, start + 1, _character_bits(lookahead[0])
        )
        for kind, matches in (
            ("word", self._words(lookahead)),
            ("date", _match_dates(lookahead)),
            ("repeat", self._repeats(lookahead)),
            ("walk", _match_keyboard_walks(lookahead)),
        ):
            for length, bits in matches:
                yield PatternMatch(kind, start, start + length, PATTERN_BITS + bits)

    def _words(self, lookahead: str) -> Iterator[tuple[int, float]]:
        """Yield dictionary matches scored by rank; capitals, leetspeak and separators add cost."""
        word, n_substitutions = "", 0
        for length, character in enumerate(lookahead, start=1):
            word += _normalize_character(character)
            n_substitutions += _normalize_character(character) != character
            if word not in self._prefixes:
                return
            if word in self._ranks:
                has_common_casing = lookahead[:length] in (
                    word.upper(),
                    word.capitalize(),
                )
                n_variants = 2 if has_common_casing else 1 + n_substitutions * length
                bits = math.log2(self._ranks[word] * n_variants)
                yield length, bits
                if lookahead.startswith(WORD_SEPARATORS, length):
                    yield length + 1, bits + math.log2(len(WORD_SEPARATORS))

    def _repeats(self, lookahead: str) -> Iterator[tuple[int, float]]:
        if match := _REPEAT_PATTERN.match(lookahead):
            unit_bits = self.bits(match[1])
            for n_repeats in range(2, match.end() // len(match[1]) + 1):
                yield n_repeats * len(match[1]), unit_bits + math.log2(n_repeats)


def _normalize_character(character: str) -> str:
    return LEET_SUBSTITUTIONS.get(character) or character.lower()


def _character_bits(character: str) -> float:
    return math.log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _match_dates(lookahead: str) -> Iterator[tuple[int, float]]:
    if lookahead[0].isdigit():
        for pattern, n_guesses in _DATE_PATTERNS:
            if match := pattern.match(lookahead):
                yield match.end(), math.log2(n_guesses)


def _match_keyboard_walks(lookahead: str) -> Iterator[tuple[int, float]]:
    """Yield keyboard walks scored by starting key, length, direction changes and shift changes."""
    bits = math.log2(len(_KEY_POSITIONS))
    prev_direction = None
    for length, (prev_key, key) in enumerate(zip(lookahead, lookahead[1:]), start=2):
        if prev_key not in _KEY_POSITIONS or key not in _KEY_POSITIONS:
            return
        direction = (
            _KEY_POSITIONS[key][0] - _KEY_POSITIONS[prev_key][0],
            _KEY_POSITIONS[key][1] - _KEY_POSITIONS[prev_key][1],
        )
        if direction not in _ADJACENT_KEY_OFFSETS:
            return
        bits += (direction != prev_direction) * math.log2(len(_ADJACENT_KEY_OFFSETS))
        bits += (key in _SHIFTED_CHARS) != (prev_key in _SHIFTED_CHARS)
        prev_direction = direction
        if length >= _MIN_WALK_KEYS:
            yield length, bits + math.log2(length)
