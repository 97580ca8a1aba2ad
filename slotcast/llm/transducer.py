"""Compile a BPE tokenizer with an end-of-word suffix into a deterministic transducer that outputs token counts.

A state consists of the current word's character class and the pending bytes whose tokens are not yet final. The
full transition table would be far too large, so it is built lazily, like a regex engine's lazy DFA: each
transition is compiled on first use and cached.
"""

import json
import math
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers

# The split pattern implemented by the character classes below, and the English clitics it matches.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLITICS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPACE, _LETTER, _DIGIT, _MARK, _CLITIC = range(5)

# Surrogates cannot occur in valid text, so one is used as the placeholder for all special tokens.
_SPECIAL = "\ud800"
_SYMBOL_BITS = 21
_LOW_BITS = 2**_SYMBOL_BITS - 1
_SLOT_BITS = 21
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MAX_TRANSITIONS = 600_000
_FEW_LANES = 32

State = tuple[int, str]
START: State = (_SPACE, "")


class CountingTransducer:
    """Token counter compiled from a ``tokenizers`` definition.

    Each transition packs the next state id and the number of emitted tokens into one integer.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        validate_tokenizer_spec(spec)
        model = spec["model"]
        self._suffix = model["end_of_word_suffix"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        stems = (token.removesuffix(self._suffix) for token in model["vocab"])
        self._prefixes = {
            stem[:end] for stem in stems for end in range(1, len(stem) + 1)
        }
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or _SPECIAL
        )
        # This tokenizer is only needed for the library's Unicode tables, which may differ from Python's.
        spec["model"] |= {"vocab": {}, "merges": []}
        self._alphabet = Tokenizer.from_str(json.dumps(spec))
        self._spell = lru_cache(2**16)(self._spell)
        self._merge = lru_cache(2**16)(self._merge)
        self._forget()

    def prepare(self, text: str) -> str:
        """Replace special tokens with a placeholder and apply NFC. Transitions handle all other normalisation."""
        parts = self._specials.split(text)
        to_nfc = normalizers.NFC().normalize_str
        return _SPECIAL.join(
            part if unicodedata.is_normalized("NFC", part) else to_nfc(part)
            for part in parts
        )

    def number(self, state: State) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self.states)
            self.states.append(state)
        return self._numbers[state]

    def trim(self) -> None:
        """Reset the transition table if it exceeds its size limit. A reset invalidates existing state ids."""
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._forget()

    def run(
        self, symbols: np.ndarray, entry_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of code points from its entry state and return the exit states and token counts."""
        states = entry_states.astype(np.int64) << _SYMBOL_BITS
        counts = np.zeros(len(entry_states), np.int64)
        if len(entry_states) < _FEW_LANES:
            for lane, (state, row) in enumerate(zip(states.tolist(), symbols.tolist())):
                n_tokens = 0
                for symbol in row:
                    transition = self._transition(state | symbol)
                    state = transition & ~_LOW_BITS
                    n_tokens = n_tokens + (transition & _LOW_BITS)
                states[lane], counts[lane] = state, n_tokens
        else:
            for column in np.ascontiguousarray(symbols.T):
                transitions = self._lookup(states | column)
                states = transitions & ~_LOW_BITS
                counts += transitions & _LOW_BITS
        return states >> _SYMBOL_BITS, counts

    def _forget(self) -> None:
        self.states, self._numbers = [START], {START: 0}
        self._transitions: dict[int, int] = {}
        self._slots = np.full((2**_SLOT_BITS, 2), -1)

    def _lookup(self, keys: np.ndarray) -> np.ndarray:
        """Look up a batch of transitions in a direct-mapped cache, falling back to the dictionary on a miss."""
        slots = (keys.view(np.uint64) * _GOLDEN >> np.uint64(64 - _SLOT_BITS)).view(
            np.int64
        )
        cached_keys, transitions = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        if len(misses):
            transitions[misses] = list(map(self._transition, keys[misses].tolist()))
            self._slots[slots[misses]] = np.column_stack(
                [keys[misses], transitions[misses]]
            )
        return transitions

    def _transition(self, key: int) -> int:
        if key not in self._transitions:
            state = self.states[key >> _SYMBOL_BITS]
            character = chr(key & _LOW_BITS)
            n_tokens = int(character == _SPECIAL)
            for kind, char_bytes in self._spell(" " if n_tokens else character):
                state, step_tokens = self._step(state, kind, char_bytes)
                n_tokens += step_tokens
            self._transitions[key] = self.number(state) << _SYMBOL_BITS | n_tokens
        return self._transitions[key]

    def _spell(self, character: str) -> list[tuple[int, str]]:
        """Normalise a character and return the class and byte-level encoding of each resulting character."""
        pre_tokenize = self._alphabet.pre_tokenizer.pre_tokenize_str
        classified = []
        for normalized in self._alphabet.normalizer.normalize_str(character):
            if words := pre_tokenize(normalized):
                is_letter, is_mark = (
                    len(pre_tokenize(prefix + normalized)) == 1 for prefix in "a!"
                )
                classified.append(
                    (
                        _LETTER if is_letter else _MARK if is_mark else _DIGIT,
                        words[0][0],
                    )
                )
            else:
                classified.append(START)
        return classified

    def _step(self, state: State, kind: int, char_bytes: str) -> tuple[State, int]:
        """Advance the split pattern by one normalised character and return the next state and emitted token count."""
        current_kind, pending = state
        if current_kind == _CLITIC:
            if pending + char_bytes in _CLITICS:
                return START, len(self._merge(pending + char_bytes, True))
            if char_bytes and any(
                clitic.startswith(pending + char_bytes) for clitic in _CLITICS
            ):
                return (_CLITIC, pending + char_bytes), 0
            state, n_tokens = (
                self._step((_MARK, "'"), _LETTER, pending[1:])
                if pending[1:]
                else ((_MARK, "'"), 0)
            )
            state, step_tokens = self._step(state, kind, char_bytes)
            return state, n_tokens + step_tokens
        if current_kind == kind != _SPACE:
            return self._settle(kind, pending + char_bytes)
        n_flushed = len(self._merge(pending, True))
        if kind in (_SPACE, _DIGIT):
            return START, n_flushed + len(self._merge(char_bytes, True))
        state, n_tokens = (
            ((_CLITIC, char_bytes), 0)
            if char_bytes == "'"
            else self._settle(kind, char_bytes)
        )
        return state, n_flushed + n_tokens

    def _settle(self, kind: int, pending: str) -> tuple[State, int]:
        """Emit the leading tokens that no continuation of the word can change.

        The token covering the last byte must start at an offset where the remaining bytes are a prefix of some token.
        Bytes before a token boundary merge independently of what follows, so the common prefix of the tokenisations
        up to each such offset is final.
        """
        candidates = [
            self._merge(pending[:pos], False)
            for pos in range(len(pending))
            if pending[pos:] in self._prefixes
        ]
        final_tokens = os.path.commonprefix(candidates)
        return (kind, pending[sum(map(len, final_tokens)) :]), len(final_tokens)

    def _merge(self, word_bytes: str, ends_word: bool) -> tuple[str, ...]:
        parts = list(word_bytes)
        if parts and ends_word:
            parts[-1] += self._suffix
        while ranks := [
            self._ranks.get(pair, math.inf) for pair in zip(parts, parts[1:])
        ]:
            best_rank = min(ranks)
            if best_rank == math.inf:
                break
            pos = ranks.index(best_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return tuple(parts)


def validate_tokenizer_spec(spec: dict) -> None:
    """Raise ``ValueError`` if the transducer cannot reproduce the tokenizer's behaviour."""
    model = spec["model"]
    pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    normalizer_types = [
        step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
    ]
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if not (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and normalizer_types == ["NFC", "Replace", "Lowercase"]
        and pre_tokenizers[0].get("pattern") == {"Regex": _SPLIT_PATTERN}
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only lower-casing BPE tokenizers with word ends and the standard split can be compiled"
        )
