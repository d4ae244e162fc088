"""Byte-pair encoding as a lazily determinised finite-state transducer.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair
(Berglund et al. 2024). A nondeterministic transducer can therefore read bytes, try each token boundary and
prune paths with an invalid pair. A *hypothesis* consists of the completed tokens plus the prefix of the
current token. Each deterministic state is a set of active hypotheses. Leading tokens shared by all
hypotheses are emitted, so output lags input only by the few unresolved tokens, and the lag does not
grow with the text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np

from roomtide.llm.common.arrays import lookup_sorted, lengths_to_offsets, concat_ranges
from roomtide.llm.common.texts import to_binary_array
from roomtide.llm.tokens.words import TOKEN_ID_DTYPE

Hypothesis = tuple[tuple[bytes, ...], bytes]

_NO_MERGE = 1 << 62
# End-of-input sentinel, read after the last byte.
_END_SYMBOL = 256
_ALPHABET_SIZE = _END_SYMBOL + 1
_SHORT_PIECE_BYTES = 32
_PIECES_PER_BATCH = 8192


class Transducer:
    """Encode bytes as packed token ids, resetting the transition cache when it reaches ``max_transitions``."""

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = 400_000):
        self._ranks = ranks
        self._max_moves = max_transitions
        self._ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self._open_prefixes = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._stands = lru_cache(1 << 16)(self._merges_into)
        self._forget()

    def _forget(self) -> None:
        # State ids are multiples of _ALPHABET_SIZE, so state + symbol is a unique transition key.
        self._numbers: dict[bytes, int] = {}
        self._guesses: list[tuple[Hypothesis, ...]] = []
        # Transition ids start at 1. Transition n leads to targets[n] and emits output[ends[n - 1]:ends[n]].
        self._moves: dict[int, int] = {}
        self._targets, self._ends, self._output = (
            array("q", [0]),
            array("q", [0]),
            bytearray(),
        )
        self._sorted_keys, self._sorted_moves = np.empty((2, 0), np.int64)
        self._state_of((((), b""),))

    def _make_room(self, state: int) -> int:
        """Reset the cache if it is full, and return the possibly reassigned id of ``state``."""
        if len(self._moves) < self._max_moves:
            return state
        hypotheses = self._guesses[state // _ALPHABET_SIZE]
        self._forget()
        return self._state_of(hypotheses)

    def _merges_into(self, *tokens: bytes) -> bool:
        """Return whether merging the tokens' bytes, lowest rank first, reproduces the same tokens."""
        text, get_rank = b"".join(tokens), self._ranks.get
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranks = [
                get_rank(left + right, _NO_MERGE)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == _NO_MERGE:
                break
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
        return tuple(parts) == tokens

    def _state_of(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        """Get or create a state's id. Its last hypothesis is the correct one if the input ends here."""
        pending = b"".join(hypotheses[-1][0])
        if pending not in self._numbers:
            self._numbers[pending] = len(self._guesses) * _ALPHABET_SIZE
            self._guesses.append(hypotheses)
        return self._numbers[pending]

    def _determinise(
        self, hypotheses: tuple[Hypothesis, ...], symbol: int
    ) -> tuple[int, tuple[bytes, ...]]:
        """Compute one transition and return the next state and the emitted tokens."""
        if symbol == _END_SYMBOL:
            return 0, hypotheses[-1][0]
        byte = bytes([symbol])
        extended = [(tokens, prefix + byte) for tokens, prefix in hypotheses]
        final = next(
            (*tokens, token)
            for tokens, token in extended
            if token in self._ids and self._stands(*tokens[-1:], token)
        )
        active = [
            hypothesis
            for hypothesis in extended
            if hypothesis[1] in self._open_prefixes
        ] + [(final, b"")]
        common_len = min(len(tokens) for tokens, _ in active)
        while any(tokens[:common_len] != final[:common_len] for tokens, _ in active):
            common_len -= 1
        return (
            self._state_of(
                tuple([(tokens[common_len:], prefix) for tokens, prefix in active])
            ),
            final[:common_len],
        )

    def _move(self, key: int) -> int:
        """Return a transition's id, computing and caching the transition on first use."""
        if key not in self._moves:
            target, tokens = self._determinise(
                self._guesses[key // _ALPHABET_SIZE], key % _ALPHABET_SIZE
            )
            self._moves[key] = len(self._targets)
            self._targets.append(target)
            self._output += b"".join(map(self._ids.get, tokens))
            self._ends.append(len(self._output))
        return self._moves[key]

    def _index_new_moves(self) -> None:
        num_indexed = len(self._sorted_keys)
        keys = np.fromiter(
            islice(reversed(self._moves), len(self._moves) - num_indexed), np.int64
        )[::-1]
        order = np.argsort(keys)
        positions = np.searchsorted(self._sorted_keys, keys[order])
        self._sorted_keys = np.insert(self._sorted_keys, positions, keys[order])
        self._sorted_moves = np.insert(
            self._sorted_moves, positions, num_indexed + 1 + order
        )

    def _run_side_by_side(self, pieces: list[bytes]) -> list[bytes]:
        """Encode a batch of pieces in lockstep, with one vectorised lookup per symbol position."""
        self._make_room(0)
        self._index_new_moves()
        lengths = np.fromiter(map(len, pieces), np.int64)
        symbols = np.insert(
            np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64),
            lengths.cumsum(),
            _END_SYMBOL,
        )
        offsets = lengths_to_offsets(lengths + 1)
        states = np.zeros_like(lengths)
        path = np.empty_like(symbols)
        for step in range(lengths.max() + 1):
            active = np.flatnonzero(lengths >= step)
            keys, inverse = np.unique(
                states[active] + symbols[offsets[active] + step], return_inverse=True
            )
            transitions = lookup_sorted(self._sorted_keys, self._sorted_moves, keys)
            transitions[transitions == 0] = list(
                map(self._move, keys[transitions == 0].tolist())
            )
            path[offsets[active] + step] = transitions[inverse]
            states[active] = np.asarray(self._targets)[transitions][inverse]
        starts, ends = (
            np.asarray(self._ends)[np.stack([path - 1, path])]
            // TOKEN_ID_DTYPE.itemsize
        )
        ids = np.frombuffer(self._output, TOKEN_ID_DTYPE)[
            concat_ranges(starts, ends - starts)
        ].tobytes()
        return (
            to_binary_array(
                ids,
                lengths_to_offsets(ends - starts)[offsets] * TOKEN_ID_DTYPE.itemsize,
            )
            .to_numpy(False)
            .tolist()
        )

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece of text as packed token ids in a single pass over its bytes."""
        if token_id := self._ids.get(piece):
            return token_id
        state, ids = 0, bytearray()
        for symbol in chain(piece, [_END_SYMBOL]):
            transition = self._moves.get(state + symbol) or self._move(
                self._make_room(state) + symbol
            )
            state = self._targets[transition]
            ids += self._output[self._ends[transition - 1] : self._ends[transition]]
        return bytes(ids)

    def encode_all(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Encode each piece as :meth:`encode` does, processing short pieces in vectorised batches."""
        batch_mask = [
            len(piece) <= _SHORT_PIECE_BYTES and piece not in self._ids
            for piece in pieces
        ]
        short_pieces = [
            piece for piece, is_short in zip(pieces, batch_mask) if is_short
        ]
        batches = (
            short_pieces[i : i + _PIECES_PER_BATCH]
            for i in range(0, len(short_pieces), _PIECES_PER_BATCH)
        )
        encoded = chain.from_iterable(map(self._run_side_by_side, batches))
        return (
            next(encoded) if is_short else self.encode(piece)
            for piece, is_short in zip(pieces, batch_mask)
        )

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any cached state."""
        return max(map(len, self._numbers))
