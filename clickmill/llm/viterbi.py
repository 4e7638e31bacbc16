"""Streaming Viterbi segmentation of text into subword pieces.

The search consumes one character at a time. Its window is the longest suffix of the input that is
a prefix of some piece, so it is never longer than the longest piece. Each boundary stores a
backpointer to the start of its best last piece. Once the paths from all boundaries in the window
converge on an earlier boundary, the pieces before it are final, so they are emitted and discarded.

In a unigram model, the best path has the highest total score. In a byte-pair encoding (BPE) model,
a transition is valid only between two pieces that the merges would leave unchanged. Exactly one
path consists of valid transitions, and it matches the result of running BPE on the whole text
(Berglund and van der Merwe, 2023).
"""

import math
from collections.abc import Iterable, Iterator, Mapping

_MAX_CACHED_STEPS = 2**20


class Lattice:
    """Segmentation lattice over the pieces in `scores`, which must include their characters too."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = scores
        self._by_merges = by_merges
        self._longest = max(map(len, scores), default=1)
        # Lazily filled transition cache: piece -> previous piece -> whether the pair is valid.
        self._steps: dict[str, dict[str, bool]] = {piece: {} for piece in scores}
        self._n_steps = 0
        edges = {
            piece: (piece, -len(piece), transitions)
            for piece, transitions in self._steps.items()
        }
        prefixes = {piece[:n] for piece in scores for n in range(len(piece) + 1)}
        # For each possible window, the pieces that are suffixes of it, longest first.
        self._endings = {
            window: tuple(
                edges[window[n:]] for n in range(len(window)) if window[n:] in edges
            )
            for window in prefixes | {""}
        }

    def best_path(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield a text's pieces as they become final. An unknown character is its own piece."""
        endings = self._endings
        scores = self._scores
        by_merges = self._by_merges
        # Indexed by boundary since the last commit: the piece ending there and its path score.
        last_pieces, path_scores, window, next_commit = [""], [0.0], "", self._longest
        for character in characters:
            window += character
            while (candidates := endings.get(window)) is None:
                window = window[1:]
            if not candidates:
                yield from _backtrack_pieces(last_pieces, len(last_pieces) - 1)
                yield character
                last_pieces, path_scores, window, next_commit = (
                    [""],
                    [0.0],
                    "",
                    self._longest,
                )
                continue
            if by_merges:
                for piece, start, transitions in candidates:
                    if (is_valid := transitions.get(last_pieces[start])) is None:
                        is_valid = self._learn_step(last_pieces[start], piece)
                    if is_valid:
                        break
            else:
                best_score, _, piece = max(
                    (path_scores[n] + scores[p], -n, p) for p, n, _ in candidates
                )
                path_scores.append(best_score)
            last_pieces.append(piece)
            if len(last_pieces) > next_commit:
                commit_boundary = _find_convergence_point(last_pieces, len(window))
                yield from _backtrack_pieces(last_pieces, commit_boundary)
                del last_pieces[:commit_boundary], path_scores[:commit_boundary]
                next_commit = len(last_pieces) + self._longest
        yield from _backtrack_pieces(last_pieces, len(last_pieces) - 1)

    def _learn_step(self, prev_piece: str, piece: str) -> bool:
        self._n_steps += 1
        if self._n_steps % _MAX_CACHED_STEPS == 0:
            for transitions in self._steps.values():
                transitions.clear()
        is_valid = self._steps[piece][prev_piece] = self._survives_merging(
            prev_piece, piece
        )
        return is_valid

    def _survives_merging(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE on the two pieces' characters, best pair first, reproduces them."""
        parts = [*prev_piece, *piece]
        while len(parts) > 1:
            merge_scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            idx = merge_scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts == ([prev_piece, piece] if prev_piece else [piece])


def _find_convergence_point(last_pieces: list[str], window_length: int) -> int:
    """Return the latest boundary shared by the paths from all boundaries in the window."""
    frontier = set(range(len(last_pieces) - 1 - window_length, len(last_pieces)))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - len(last_pieces[latest]))
    return frontier.pop()


def _backtrack_pieces(last_pieces: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(last_pieces[boundary])
        boundary -= len(last_pieces[boundary])
    return pieces[::-1]
