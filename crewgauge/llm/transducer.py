"""A byte-level BPE tokenizer compiled into a deterministic transducer that emits token counts.

The tokenizer is a cascade of three finite-state machines: one matches special tokens, one splits text into
pre-tokens, and one merges the bytes of each pre-token. A transducer state combines the states of all three.
Each transition consumes one code point and emits the number of tokens it finalizes, meaning that no further
input can change them.

The full product automaton would have many millions of states, few of which a corpus visits. As in a lazy DFA
regex engine, each transition is therefore compiled on first use and cached in a lookup table.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from crewgauge.errors import ConfigError

START_STATE = 0

# End-of-text sentinel that resets the transducer to START_STATE. As a surrogate, it never occurs in valid text.
END_SYMBOL = "\ud800"

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_LETTER = r"\p{L}"
_NUMBER = r"\p{N}"
_SPACE = r"\s"
_OTHER = "other"
_CONTRACTION_PREFIXES = {
    contraction[:2] for contraction in CONTRACTIONS if len(contraction) > 2
}
_SYMBOL_BITS = 21
_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1 << 16)
def character_class(character: str) -> str:
    """Classify a character using the tokenizer library's own Unicode tables."""
    for pattern in (_LETTER, _NUMBER, _SPACE):
        if not _build_splitter(pattern).pre_tokenize_str(character):
            return pattern
    return _OTHER


@lru_cache
def _build_splitter(pattern: str) -> Split:
    return Split(Regex(pattern), "removed")


@lru_cache(maxsize=1 << 16)
def split_step(run: str, held: str, symbol: str) -> tuple[str, str, str]:
    """Advance the byte-level pre-tokenizer by one symbol and return the new ``run``, ``held`` and output text.

    ``run`` is the character class that would extend the current pre-token. ``held`` buffers the last whitespace
    character or a contraction prefix, which needs lookahead to be assigned to a pre-token. In the output,
    ``END_SYMBOL`` marks the end of a pre-token.
    """

    def replay(output: str, run: str, symbols: str) -> tuple[str, str, str]:
        held = ""
        for next_symbol in symbols:
            run, held, step_output = split_step(run, held, next_symbol)
            output += step_output
        return run, held, output

    if held.startswith("'"):
        if held + symbol in CONTRACTIONS:
            return "", "", held + symbol + END_SYMBOL
        return (
            ("", held + symbol, "")
            if held + symbol in _CONTRACTION_PREFIXES
            else replay("'", _OTHER, held[1:] + symbol)
        )
    if symbol == END_SYMBOL:
        return "", "", held + END_SYMBOL
    char_class = character_class(symbol)
    if held:
        if char_class == _SPACE:
            return "", symbol, held
        return (
            (char_class, "", END_SYMBOL + held + symbol)
            if held == " "
            else replay(END_SYMBOL + held + END_SYMBOL, "", symbol)
        )
    if char_class == run:
        return run, "", symbol
    return (
        ("", symbol, END_SYMBOL)
        if char_class == _SPACE or symbol == "'"
        else (char_class, "", END_SYMBOL + symbol)
    )


class BpeMerger:
    """Incremental BPE state machine. Its state is the current pre-token's bytes whose tokens are not yet finalized."""

    def __init__(self, merges: list):
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = {
            0x100 + i: byte
            for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._ranks = {
            tuple(
                part.translate(unicode_to_byte).encode("latin-1") for part in pair
            ): rank
            for rank, pair in enumerate(pairs)
        }
        tokens = map(b"".join, self._ranks)
        self._growing = {
            token[:length] for token in tokens for length in range(1, len(token))
        }
        self._edges = lru_cache(maxsize=1 << 17)(self._merge)

    def count(self, pending: bytes) -> int:
        """Return the token count of the pending bytes, assuming their pre-token ends here."""
        return self._edges(pending).bit_count() - 1

    def settle(self, pending: bytes) -> tuple[bytes, int]:
        """Remove the leading finalized tokens and return the remaining bytes and the number of tokens removed.

        The token containing the next byte starts either at the end of ``pending`` or at a suffix that is a prefix
        of some token. The bytes before that offset merge independently. Boundaries shared by all cases are final.
        """
        final_boundaries = self._edges(pending)
        for offset in range(len(pending)):
            if pending[offset:] in self._growing:
                final_boundaries &= self._edges(pending[:offset])
        return (
            pending[final_boundaries.bit_length() - 1 :],
            final_boundaries.bit_count() - 1,
        )

    def _merge(self, data: bytes) -> int:
        """Apply BPE merges and return the token boundaries as a bitmask with one bit per byte offset."""
        get_rank = self._ranks.get
        parts = [data[offset : offset + 1] for offset in range(len(data))]
        ranks = [get_rank(pair, math.inf) for pair in zip(parts, parts[1:])]
        while ranks and (min_rank := min(ranks)) < math.inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((parts[i - 1], parts[i]), math.inf)
            if i < len(ranks):
                ranks[i] = get_rank((parts[i], parts[i + 1]), math.inf)
        boundaries = 1
        for part in reversed(parts):
            boundaries = boundaries << len(part) | 1
        return boundaries


class Transducer:
    """Transducer for a ``tokenizers`` JSON definition. States are numbered from ``START_STATE`` in discovery order."""

    def __init__(self, definition: str, max_states: int = 400_000):
        config = json.loads(definition)
        check_compilable(config)
        self._specials = {token["content"] for token in config["added_tokens"]}
        self._special_starts = {
            token[:length]
            for token in self._specials
            for length in range(len(token) + 1)
        } | {""}
        self._merger = BpeMerger(config["model"]["merges"])
        self._max_states = max_states
        self._clear()

    def trim(self) -> None:
        """Clear compiled states and transitions if ``max_states`` is exceeded, invalidating existing state ids."""
        if len(self._states) > self._max_states:
            self._clear()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one transition to each state and return the next states and emitted token counts."""
        keys = states << _SYMBOL_BITS | symbols
        slots = (keys.view(np.uint64) * _HASH_MULTIPLIER >> (64 - _SLOT_BITS)).view(
            np.int64
        )
        entries = self._table.take(slots, axis=0)
        transitions = entries[:, 1]
        if len(misses := np.flatnonzero(entries[:, 0] != keys)):
            transitions[misses] = self._fill(keys[misses], slots[misses])
        return transitions >> 32, transitions & 0xFFFFFFFF

    def walk(self, state: int, symbols: np.ndarray) -> tuple[int, int]:
        """Consume a single sequence of symbols and return the final state and total token count."""
        get_transition = lru_cache(maxsize=1 << 16)(self._compile)
        total = 0
        for symbol in symbols.tolist():
            state, emitted = divmod(
                get_transition(state << _SYMBOL_BITS | symbol), 1 << 32
            )
            total += emitted
        return state, total

    def _clear(self) -> None:
        self._states = [("", "", "", b"")]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._table = np.full((1 << _SLOT_BITS, 2), -1, np.int64)

    def _fill(self, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Insert missing transitions into the hash table and return them. Displaced entries move to adjacent slots."""
        keys, first_indices, inverse_indices = np.unique(
            keys, return_index=True, return_inverse=True
        )
        slots = slots[first_indices]
        entries = self._table[slots ^ 1]
        displaced = self._table[slots]
        is_missing = entries[:, 0] != keys
        entries[is_missing, 1] = list(map(self._compile, keys[is_missing].tolist()))
        entries[:, 0] = keys
        is_occupied = displaced[:, 0] >= 0
        self._table[slots[is_occupied] ^ 1] = displaced[is_occupied]
        self._table[slots] = entries
        return entries[inverse_indices, 1]

    def _compile(self, key: int) -> int:
        """Compile a transition, packing its target state into the high 32 bits and its token count into the low 32."""
        state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
        special_prefix, run, held, pending = self._states[state_id]
        special_prefix, text, emitted = self._match_special(
            special_prefix + chr(symbol)
        )
        for character in text:
            run, held, output = split_step(run, held, character)
            *pre_tokens, remainder = output.split(END_SYMBOL)
            for pre_token in pre_tokens:
                emitted += self._merger.count(pending + pre_token.encode())
                pending = b""
            pending += remainder.encode()
        pending, n_finalized = self._merger.settle(pending)
        state = (special_prefix, run, held, pending)
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state] << 32 | emitted + n_finalized

    def _match_special(self, text: str) -> tuple[str, str, int]:
        """Return any partial special-token match, the preceding plain text, and the number of complete matches."""
        start = 0
        while text[start:] not in self._special_starts:
            start += 1
        return (
            ("", text[:start] + END_SYMBOL, 1)
            if text[start:] in self._specials
            else (text[start:], text[:start], 0)
        )


def check_compilable(config: dict) -> None:
    """Raise ``ConfigError`` unless the tokenizer is plain byte-level BPE."""
    if unsupported_feature := next(_find_unsupported_features(config), None):
        raise ConfigError(
            f"This tokenizer cannot be compiled: it has {unsupported_feature}."
        )


def _find_unsupported_features(config: dict) -> Iterator[str]:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if config["normalizer"]:
        yield "a normalizer"
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        yield "a pre-tokenizer other than the byte-level split"
    if "merges" not in model:
        yield "a model other than BPE"
    yield from filter(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in added_tokens:
        yield from (
            f"an added token with {flag}"
            for flag in ("single_word", "lstrip", "rstrip")
            if token[flag]
        )
        if sum(token["content"] in other["content"] for other in added_tokens) > 1:
            yield "an added token within another"
        if any(map(str.isspace, token["content"])):
            yield "an added token with white space"
