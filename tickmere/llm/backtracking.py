"""Backtracking byte-pair encoding (BPE) that tokenises text without running merges over the whole input.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is the BPE encoding of its
own text. A single pass can therefore try the longest match first and backtrack when no piece is valid. Based on van
Antwerpen and Neubeck, "So many tokens, so little time" (2024).

Text is an array of code points. It is split into segments that no piece crosses, which are processed in lockstep.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

# Outside the Unicode range, so no piece can match across it.
SEPARATOR = 0x110000

_LANE_CHARS = 128
_PAIR_CACHE_SIZE = 1_048_573
_NOTHING, _FOREIGN = 0, 1


class PieceSplitter:
    """Splits text into BPE pieces using a vocabulary's scores.

    A piece ID is an index into ``pieces``, which also contains every character in the vocabulary and two
    empty sentinel entries: one for no piece and one for out-of-vocabulary characters.
    """

    def __init__(self, scores: Mapping[str, float]):
        self.pieces = ["", "", *dict.fromkeys([*scores, *"".join(scores)])]
        ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces) if piece}
        self._matcher = _LongestMatchAutomaton(self.pieces)
        self._scores = np.array([scores.get(piece, -np.inf) for piece in self.pieces])
        self._sizes = np.array([max(len(piece), 1) for piece in self.pieces], np.int32)
        self._letters = np.zeros((len(self.pieces), self._sizes.max()), np.int32)
        self._letters[_FOREIGN, 0] = _FOREIGN
        self._shorter = np.zeros(len(self.pieces), np.int32)
        merges = {}
        for piece, piece_id in ids.items():
            self._letters[piece_id, : len(piece)] = [ids[char] for char in piece]
            for prefix, suffix in (
                (piece[:i], piece[i:]) for i in range(1, len(piece)) if piece[:i] in ids
            ):
                self._shorter[piece_id] = ids[prefix]
                if suffix in ids:
                    merges[ids[prefix], ids[suffix]] = piece_id
        self._merges = _PairMap(merges)

    def split(self, text: np.ndarray) -> np.ndarray:
        """Return the ID of the piece starting at each position, or 0. Runs in time linear in the text length."""
        longest = self._matcher.find(np.append(text, np.int32(SEPARATOR)))
        positions = np.arange(len(text), dtype=np.int32)
        stop = (
            np.flatnonzero(
                np.maximum.accumulate(positions + self._sizes[longest[:-1]])
                == positions + 1
            )
            + 1
        )
        start = np.append(0, stop)[:-1]
        piece = longest[start]

        starting_at = np.zeros(len(text), np.int32)
        ending_at = np.zeros(len(text), np.int32)
        # The encoding of any prefix is unique, so a position that failed once never needs to be retried.
        failed_bits = np.zeros(len(text) // 8 + 1, np.uint8)
        while len(start):
            end = start + self._sizes[piece]
            is_valid = (failed_bits[end >> 3] >> (end & 7) & 1 == 0) & self._compatible(
                ending_at[start], piece
            )
            starting_at[start[is_valid]] = piece[is_valid]
            active = np.flatnonzero(~is_valid | (end < stop))
            start, end, stop, piece, is_valid = (
                values[active] for values in (start, end, stop, piece, is_valid)
            )

            ending_at[end[is_valid]] = piece[is_valid]
            start, piece = np.where(is_valid, end, start), np.where(
                is_valid, longest[end], self._shorter[piece]
            )
            if len(exhausted := np.flatnonzero(piece == _NOTHING)):
                np.bitwise_or.at(
                    failed_bits,
                    start[exhausted] >> 3,
                    (1 << (start[exhausted] & 7)).astype(np.uint8),
                )
                piece[exhausted] = ending_at[start[exhausted]]
                start[exhausted] -= self._sizes[piece[exhausted]]
                starting_at[start[exhausted]] = _NOTHING
        return starting_at

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Direct-mapped cache. Each slot holds a pair key, with the pair's compatibility flag in the lowest bit."""
        return np.zeros(_PAIR_CACHE_SIZE, np.int64)

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        entries = self._verdicts[keys % _PAIR_CACHE_SIZE]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            new_entries = new_keys << 1 | self._survive_merging(
                new_keys >> 31, new_keys & (2**31 - 1)
            )
            self._verdicts[new_keys % _PAIR_CACHE_SIZE], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _survive_merging(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE on each pair's characters (highest score first, then leftmost) reproduces the pair."""
        char_ids = np.hstack(
            [
                self._letters[left],
                self._letters[right],
                np.zeros((len(left), 2), np.int32),
            ]
        )
        is_padding = char_ids == _NOTHING
        width = (~is_padding).sum(axis=1).max() + 2
        parts = np.take_along_axis(
            char_ids, is_padding.argsort(axis=1, kind="stable")[:, :width], axis=1
        )
        result = np.zeros((len(left), 2), np.int32)
        rows = np.arange(len(left))
        while len(rows):
            result[rows] = parts[:, :2]
            candidates = self._merges.look_up(parts[:, :-1], parts[:, 1:])
            best = self._scores[candidates].argmax(axis=1, keepdims=True)
            merged = np.take_along_axis(candidates, best, axis=1)
            parts = np.where(
                np.arange(candidates.shape[1]) < best, parts[:, :-1], parts[:, 1:]
            )
            np.put_along_axis(parts, best, merged, axis=1)
            parts = parts[merged[:, 0] != _NOTHING]
            rows = rows[merged[:, 0] != _NOTHING]
        return np.where(
            left == _NOTHING,
            result[:, 0] == right,
            (result[:, 0] == left) & (result[:, 1] == right),
        )


class _LongestMatchAutomaton:
    """Aho-Corasick automaton over reversed pieces. Scans backwards for the longest piece starting at each position."""

    def __init__(self, pieces: Sequence[str]):
        suffixes = sorted(
            {piece[i:] for piece in pieces for i in range(len(piece) + 1)},
            key=lambda s: (len(s), s),
        )
        state_ids = {suffix: state for state, suffix in enumerate(suffixes)}
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        transitions = {}
        failure_links = [0]
        longest = [_FOREIGN]
        for state, suffix in enumerate(suffixes[1:], 1):
            transitions[state_ids[suffix[1:]], ord(suffix[0])] = state
            prefixes = (suffix[:i] for i in reversed(range(len(suffix))))
            failure_links.append(
                next(state_ids[prefix] for prefix in prefixes if prefix in state_ids)
            )
            longest.append(piece_ids.get(suffix, longest[failure_links[-1]]))
        self._arcs = _PairMap(transitions)
        self._depth = len(suffixes[-1])
        self._failures = np.array(failure_links, np.int32)
        self._longest = np.array(longest, np.int32)

    def find(self, text: np.ndarray) -> np.ndarray:
        """Return the longest piece at each position. Lanes run in lockstep and overlap by the maximum piece length."""
        n_lanes = -(-len(text) // _LANE_CHARS)
        reversed_text = np.pad(
            text[::-1], (self._depth, _LANE_CHARS), constant_values=SEPARATOR
        )
        states = np.zeros((self._depth + _LANE_CHARS + 1, n_lanes), np.int32)
        for step in range(self._depth + _LANE_CHARS):
            chars = reversed_text[step::_LANE_CHARS][:n_lanes].copy()
            lanes = np.flatnonzero(chars != SEPARATOR)
            current = states[step].take(lanes)
            while len(lanes):
                states[step + 1][lanes] = next_states = self._arcs.look_up(
                    current, chars.take(lanes)
                )
                unmatched = np.flatnonzero((next_states == 0) & (current != 0))
                lanes = lanes.take(unmatched)
                current = self._failures.take(current.take(unmatched))
        return self._longest[states[self._depth + 1 :].T.reshape(-1)[: len(text)][::-1]]


class _PairMap:
    """Hash map from integer pairs to positive integers, with vectorised lookups. Missing pairs map to 0."""

    def __init__(self, entries: Mapping[tuple[int, int], int]):
        self._keys = pd.Index(
            _pair_keys(*np.array(list(entries), np.int64).reshape(-1, 2).T)
        )
        self._values = np.array([*entries.values(), 0], np.int32)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._values[
            self._keys.get_indexer(_pair_keys(left, right).reshape(-1))
        ].reshape(left.shape)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 31 | right
