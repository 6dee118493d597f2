"""Batched Viterbi segmentation that reuses work across words with common prefixes.

The best path to a position in a word depends only on the preceding characters. Sorting words is equivalent to a
depth-first traversal of their trie, so the stack of forward states is truncated to the prefix shared with the
previous word, and only the remaining characters are scored.

A unigram model scores a path by summing its piece scores. BPE scores are merge ranks instead, so their sum is
meaningless. The BPE segmentation is the unique path on which every pair of adjacent pieces is unchanged by running
BPE on the pair's text alone. Scoring each step as 0 or minus infinity according to that check lets the same search
reproduce the BPE result exactly.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# SentencePiece subtracts this from its lowest score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

_MAX_CACHE_ENTRIES = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A model's regular pieces. Out-of-vocabulary characters map to `byte_ids` if present, else to `unknown_id`."""

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    unknown_id: int
    byte_ids: Sequence[int] = ()


class Edge(NamedTuple):
    """A candidate piece ending at a position. `may_follow` caches whether it is valid after a given piece."""

    size: int
    piece: str
    reversed_ids: tuple[int, ...]
    score: float
    may_follow: dict[str, bool]


# The best path to a position: (last piece, that piece's reversed ids, path score, backpointer).
ForwardState = tuple[str, tuple[int, ...], float, "Forward | None"]

# The automaton state after reading a character: (longest suffix of the text that is a prefix of a piece, cached
# outgoing transitions, edges for the pieces that end here, longest first).
Transition = tuple[str, dict[str, "Transition"], tuple[Edge, ...]]


class Lattice(ABC):
    """Base class for Viterbi search over a vocabulary's pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._prefixes = {
            piece[:end] for piece in vocabulary.ids for end in range(len(piece) + 1)
        } | {""}
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        self._transitions: dict[str, dict[str, Transition]] = {"": {}}
        self._edges: dict[str, Edge] = {}
        self._remembered = 0

    def segment_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's piece ids. Input order doesn't affect the ids, but sorting maximises prefix reuse."""
        prev_word = ""
        states = [("", self._transitions[""], ())]
        forward = [("", (), 0.0, None)]
        for word in words:
            prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                prefix_len += 1
            del states[prefix_len + 1 :], forward[prefix_len + 1 :]
            state = states[-1]
            for char in word[prefix_len:]:
                state = state[1].get(char) or self._read(state, char)
                states.append(state)
                forward.append(self._best_step(forward, state[2]))
            prev_word = word
            yield _backtrack_ids(forward[-1])

    @abstractmethod
    def _best_step(
        self, forward: list[ForwardState], edges: Sequence[Edge]
    ) -> ForwardState:
        """Return the best path to the next position that ends with one of `edges`."""

    def _read(self, state: Transition, char: str) -> Transition:
        self._make_room()
        text, transitions = state[0] + char, state[1]
        suffixes = [text[start:] for start in range(len(text) + 1)]
        longest_match = next(suffix for suffix in suffixes if suffix in self._prefixes)
        edges = tuple(
            self._edge(suffix)
            for suffix in suffixes
            if suffix in self._vocabulary.ids or suffix == char
        )
        transitions[char] = (
            longest_match,
            self._transitions.setdefault(longest_match, {}),
            edges,
        )
        return transitions[char]

    def _edge(self, piece: str) -> Edge:
        vocab = self._vocabulary
        if piece not in self._edges:
            fallback_ids = (
                [vocab.byte_ids[byte] for byte in piece.encode()]
                if vocab.byte_ids
                else [vocab.unknown_id]
            )
            ids = [vocab.ids[piece]] if piece in vocab.ids else fallback_ids
            score = vocab.scores.get(piece, self._unknown_score)
            self._edges[piece] = Edge(
                len(piece), piece, tuple(reversed(ids)), score, {}
            )
        return self._edges[piece]

    def _make_room(self) -> None:
        """Count a new cache entry and clear the caches if the limit is exceeded."""
        self._remembered += 1
        if self._remembered > _MAX_CACHE_ENTRIES:
            for cache in [
                *self._transitions.values(),
                *(edge.may_follow for edge in self._edges.values()),
            ]:
                cache.clear()
            self._remembered = 0


class UnigramLattice(Lattice):
    """Unigram segmentation: selects the highest-scoring path, breaking ties by the longest final piece."""

    def _best_step(
        self, forward: list[ForwardState], edges: Sequence[Edge]
    ) -> ForwardState:
        size, piece, ids, score, _ = max(
            edges, key=lambda edge: forward[-edge.size][2] + edge.score
        )
        return piece, ids, forward[-size][2] + score, forward[-size]


class MergeLattice(Lattice):
    """BPE segmentation: equivalent to repeatedly merging the highest-scoring adjacent pair, leftmost on ties."""

    def _best_step(
        self, forward: list[ForwardState], edges: Sequence[Edge]
    ) -> ForwardState:
        # Exactly one edge is valid, so the last candidate, a single character, needs no check.
        for size, piece, ids, _, may_follow in edges:
            path = forward[-size]
            is_valid = size == 1 or may_follow.get(path[0])
            if is_valid is None:
                self._make_room()
                is_valid = may_follow[path[0]] = self._stay_apart(path[0], piece)
            if is_valid:
                break
        return piece, ids, 0.0, path

    def _stay_apart(self, left: str, right: str) -> bool:
        get_score = self._vocabulary.scores.get
        symbols = list(left + right)
        scores = [
            get_score(first + second, -math.inf)
            for first, second in zip(symbols, symbols[1:])
        ]
        while scores and (best_score := max(scores)) > -math.inf:
            merge_idx = scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
            del scores[merge_idx]
            if merge_idx:
                scores[merge_idx - 1] = get_score(
                    symbols[merge_idx - 1] + symbols[merge_idx], -math.inf
                )
            if merge_idx < len(scores):
                scores[merge_idx] = get_score(
                    symbols[merge_idx] + symbols[merge_idx + 1], -math.inf
                )
        return symbols == ([left, right] if left else [right])


def _backtrack_ids(path: ForwardState | None) -> list[int]:
    ids = []
    while path:
        ids += path[1]
        path = path[3]
    ids.reverse()
    return ids
