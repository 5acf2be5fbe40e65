"""Streaming Viterbi segmentation of text into vocabulary pieces."""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

from innledger.llm.workers import BoundedCache

_STEP_CACHE_SIZE = 100_000
_PAIR_CACHE_SIZE = 340_000
_UNKNOWN_PENALTY = 10.0


class ViterbiSegmenter:
    """Finds the highest-scoring segmentation incrementally, one character at a time.

    In a unigram model, an arc's weight is its piece's log probability. In a byte-pair model,
    ``scores`` only rank merges. A sequence is a valid byte-pair encoding if and only if every pair
    of adjacent pieces re-encodes to itself in isolation (Berglund and van der Merwe, 2023). An arc
    therefore has weight zero after a compatible piece and negative infinity otherwise, so the best
    path is the byte-pair encoding. An out-of-vocabulary character becomes its own piece.
    """

    def __init__(self, scores: Mapping[str, float], byte_pair: bool):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._prefixes = {
            piece[:end] for piece in scores for end in range(len(piece))
        } | {""}
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._unbeatable = 0.0 if byte_pair else math.inf
        self._steps = BoundedCache(self._step, _STEP_CACHE_SIZE)
        self._arcs = BoundedCache(
            self._pair_arc if byte_pair else self._unigram_arc, _PAIR_CACHE_SIZE
        )

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path, committing them as the surviving paths converge.

        Only ``window``, the suffix that may still grow into a piece, is buffered. Each boundary
        since the last commit stores its best path score and, as a backpointer, the piece that ends
        there on that path.
        """
        transitions = self._steps
        arc_weights = self._arcs
        max_score = self._unbeatable
        window = ""
        backpointers = [""]
        path_scores = [0.0]
        next_check = self._longest
        for character in characters:
            window, candidates = transitions[window + character]
            best_score, best_piece = -math.inf, character
            for piece, offset in candidates:
                score = path_scores[offset] + arc_weights[backpointers[offset], piece]
                if score > best_score:
                    best_score, best_piece = score, piece
                    if score == max_score:
                        break
            backpointers.append(best_piece)
            path_scores.append(best_score)
            if len(path_scores) > next_check:
                convergence_point = _find_convergence_point(backpointers, len(window))
                yield from _path(backpointers, convergence_point)
                del backpointers[:convergence_point], path_scores[:convergence_point]
                # Back off exponentially while paths haven't converged, to keep the runtime linear.
                next_check = max(self._longest, 2 * len(path_scores))
        yield from _path(backpointers, len(path_scores) - 1)

    def _step(self, text: str) -> tuple[str, tuple[tuple[str, int], ...]]:
        """Return the next window and the (piece, start offset) pairs ending here, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = tuple(
            (suffix, -len(suffix))
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        )
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )

    def _unigram_arc(self, pair: tuple[str, str]) -> float:
        return self._scores.get(pair[1], self._unknown)

    def _pair_arc(self, pair: tuple[str, str]) -> float:
        symbols = list("".join(pair))
        while True:
            merge_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(merge_scores, default=-math.inf)) == -math.inf:
                return (
                    0.0 if symbols == [piece for piece in pair if piece] else -math.inf
                )
            i = merge_scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


def _find_convergence_point(backpointers: list[str], window_length: int) -> int:
    """Return the latest boundary common to all paths that a future piece could still extend."""
    heads = set(range(len(backpointers) - 1 - window_length, len(backpointers)))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - len(backpointers[latest]))
    return heads.pop()


def _path(backpointers: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(piece := backpointers[boundary])
        boundary -= len(piece)
    return pieces[::-1]
