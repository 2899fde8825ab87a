"""Restore obfuscated words (`1d10t`, `i d i o t`, `idiooot`) with noisy-channel decoding.

The channel model scores the ways a letter can be written, and a character 4-gram language model trained on the whole
corpus scores the intended letters. Together they define a lattice over the text, and Viterbi decoding finds its
lowest-cost path.

The first pass decodes clearly obfuscated spans. Doubled letters (`stuupid`) and split words (`stu.pid`, `lo ser`)
also occur in ordinary text, so a second pass corrects them at a higher cost, and only into words whose 4-grams all
appear in the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellstrata.llm.batches import (
    lengths_to_offsets,
    document_slices,
    concat_ranges,
    use_small_batches,
    utf8_bytes,
)
from wellstrata.llm.documents import text_or_empty

# Candidate letters for each leetspeak character.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " ._-"

# Channel model costs, in nats.
_LEET_SUBSTITUTION_COST = 1.0
_LEET_LITERAL_COST = 5.0
_SEPARATOR_INSERTION_COST = 0.2
_SEPARATOR_LITERAL_COST = 2.0
_FIRST_REPEAT_COST = 2.0
_EXTRA_REPEAT_COST = 0.1
# Extra cost of dropping a character when there is no other evidence of obfuscation.
_AMBIGUITY_PENALTY = 7.0

# Model alphabet: 0 for the gap between words, then a to z, then one symbol for all non-ASCII letters.
_ORDER = 4
_SYMBOL_BITS = 5
_GAP = 0
_OTHER_LETTER = 27
_NGRAM_TABLE_SIZE = 1 << _ORDER * _SYMBOL_BITS
_SYMBOL_OF_BYTE = bytes(
    _OTHER_LETTER if byte > 0x7F else ascii_lowercase.find(chr(byte)) + 1
    for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_LETTERS = "a-zß-ɏ"
_SIGNS = re.escape("".join(LEETSPEAK))
_GLYPH = f"[{_LETTERS}{_SIGNS}]"
_EDGE = f"[^{_LETTERS}0-9']"
_TRIPLE_LETTERS = "|".join(3 * letter for letter in ascii_lowercase)
_OBFUSCATED_WORD = f"{_GLYPH}*(?:[{_LETTERS}][0-9@$+]|[{_SIGNS}][{_LETTERS}]|{_TRIPLE_LETTERS}){_GLYPH}*"
_SPACED_OUT_WORD = (
    f"(?:^|{_EDGE}){_GLYPH}(?:[{SEPARATORS}]{{1,3}}{_GLYPH}){{2,}}(?:{_EDGE}|$)"
)
_SPAN_DELIMITER = "\x00"
_INNER_SEPARATOR = f"\\pL[{SEPARATORS}]+\\pL"
_WORD = r"[^\W\d_]+"
_CHUNKS = re.compile(f"{_WORD}(?:[{SEPARATORS}]+{_WORD})*")
_SPAN_CACHE_SIZE = 1 << 17


def count_character_ngrams(docs: DataFrame) -> np.ndarray:
    """Count the character 4-grams of all texts into a fixed-size table, excluding obfuscated spans."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NGRAM_TABLE_SIZE, np.int64)
        for batch in document_slices(batches):
            cleaned = pc.replace_substring_regex(
                pc.utf8_lower(batch["text"]),
                f"{_SPACED_OUT_WORD}|{_OBFUSCATED_WORD}",
                " ",
            )
            counts += np.bincount(_extract_ngrams(cleaned), minlength=_NGRAM_TABLE_SIZE)
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    use_small_batches(docs.sparkSession)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["gram"].to_numpy(), totals["count"].to_numpy(), _NGRAM_TABLE_SIZE
    )


class Deobfuscator:
    """Decodes texts with a language model built from the output of `count_character_ngrams`."""

    def __init__(self, ngram_counts: np.ndarray) -> None:
        self._costs = memoryview(
            -np.log(_smooth_witten_bell(ngram_counts)).astype(np.float32).ravel()
        )
        self._counted = memoryview(ngram_counts > 0)
        self._mended = lru_cache(_SPAN_CACHE_SIZE)(self._mend)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely intended texts in lowercase. Nulls become empty strings."""
        lowercased = pc.replace_substring(
            pc.utf8_lower(texts.fill_null("")), _SPAN_DELIMITER, " "
        )
        return self._restore_doubtful(self._restore_obvious(lowercased))

    def _restore_obvious(self, lowercased: pa.Array) -> pa.Array:
        delimited = pc.replace_substring_regex(
            lowercased,
            f"{_SPACED_OUT_WORD}|{_OBFUSCATED_WORD}",
            f"{_SPAN_DELIMITER}\\0{_SPAN_DELIMITER}",
        )
        parts = pc.split_pattern(delimited, _SPAN_DELIMITER)
        segments = parts.flatten()
        first_segment = parts.offsets.to_numpy()[
            pc.list_parent_indices(parts).to_numpy()
        ]
        is_span = pa.array((np.arange(len(segments)) - first_segment) % 2 == 1)
        spans = segments.filter(is_span).dictionary_encode()
        decoded = pa.array(
            [self._decode(span) for span in spans.dictionary.to_pylist()], segments.type
        )
        restored = pc.replace_with_mask(segments, is_span, decoded.take(spans.indices))
        return pc.binary_join(
            pa.ListArray.from_arrays(parts.offsets, restored),
            pa.scalar("", segments.type),
        )

    def _restore_doubtful(self, texts: pa.Array) -> pa.Array:
        """Decode words with a doubled letter or inner separator, and adjacent words that score better when merged."""
        space = pa.scalar(" ", texts.type)
        parts = pc.split_pattern(texts, " ")
        words = parts.flatten()
        encoded_words = words.dictionary_encode()
        is_start = ~self._continuations(
            encoded_words, pc.list_parent_indices(parts).to_numpy()
        )
        offsets = np.flatnonzero(np.append(is_start, True))
        segments = pc.binary_join(pa.ListArray.from_arrays(offsets, words), space)
        is_ambiguous = pc.match_substring_regex(
            encoded_words.dictionary, _INNER_SEPARATOR
        ).to_numpy(zero_copy_only=False)
        is_ambiguous |= self._may_hold_repeats(encoded_words.dictionary)
        is_span = pa.array(
            is_ambiguous[encoded_words.indices.to_numpy()[is_start]]
            | (np.diff(offsets) > 1)
        )
        spans = segments.filter(is_span).dictionary_encode()
        decoded = [
            _CHUNKS.sub(lambda match: self._mended(match[0]), span)
            for span in spans.dictionary.to_pylist()
        ]
        restored = pc.replace_with_mask(
            segments, is_span, pa.array(decoded, segments.type).take(spans.indices)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(is_start)[parts.offsets.to_numpy()], restored
            ),
            space,
        )

    def _may_hold_repeats(self, words: pa.Array) -> np.ndarray:
        """Flag words with several doubled letters, or with one that costs no more to drop than to keep."""
        data, offsets = utf8_bytes(words)
        word_indices = np.repeat(np.arange(len(words)), np.diff(offsets) + 1)
        data = np.insert(data, offsets[1:], ord(" "))
        symbols = np.frombuffer(
            data.tobytes().translate(_SYMBOL_OF_BYTE, _CONTINUATION_BYTES), np.uint8
        )
        positions = (
            np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != _GAP)) + 1
        )
        word_indices = word_indices[data >> 6 != 2][positions]
        steps = np.arange(1, _ORDER)[:, None]
        before, after = (
            _mask_after_gap(symbols.take(positions + sign * steps, mode="wrap"))
            for sign in (-1, 1)
        )
        states = sum(
            previous << lag * _SYMBOL_BITS for lag, previous in enumerate(before)
        )
        ngrams = states << _SYMBOL_BITS | symbols[positions]
        keep_cost = np.asarray(self._costs)[ngrams] + sum(
            self._read(ngrams % (_NGRAM_TABLE_SIZE >> _SYMBOL_BITS), after)[1:]
        )
        drop_cost = (
            _FIRST_REPEAT_COST + _AMBIGUITY_PENALTY + sum(self._read(states, after)[1:])
        )
        return np.bincount(word_indices, 1 + (drop_cost <= keep_cost), len(words)) > 1

    def _continuations(
        self, words: pa.DictionaryArray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Flag words where merging with the previous word saves more than dropping the separator costs.

        A merge that fails only because of the end-of-word cost is still extended, since another fragment may follow.
        """
        costs = np.asarray(self._costs)
        context_size = _ORDER - 1
        trimmed = pc.utf8_trim(words.dictionary, SEPARATORS)
        prefixes = _leading_symbols(pc.utf8_slice_codeunits(trimmed, 0, context_size))
        reversed_suffixes = _leading_symbols(
            pc.utf8_reverse(pc.utf8_slice_codeunits(trimmed, -context_size))
        )
        end_states = sum(
            symbols << lag * _SYMBOL_BITS
            for lag, symbols in enumerate(reversed_suffixes)
        )
        positions = np.flatnonzero(
            pc.binary_length(trimmed).to_numpy()[words.indices.to_numpy()]
        )
        word_ids = words.indices.to_numpy()[positions]
        between_letters = (end_states[word_ids[:-1]] != _GAP) & (
            prefixes[0][word_ids[1:]] != _GAP
        )
        can_merge = np.append(
            between_letters & (np.diff(text_indices[positions]) == 0), False
        )
        standalone_costs = sum(self._read(np.zeros_like(end_states), prefixes)[1:])
        first = last = np.flatnonzero(can_merge)
        state = end_states[word_ids[first]]
        savings = 0.0
        is_continuation = np.zeros(len(words), bool)
        while len(first):
            state, letter_costs, end_costs = self._read(
                state, prefixes.take(word_ids[last + 1], axis=1)
            )
            savings += (
                costs[end_states[word_ids[last]] << _SYMBOL_BITS]
                + standalone_costs[word_ids[last + 1]]
                - letter_costs
            )
            savings -= (
                _SEPARATOR_INSERTION_COST + _AMBIGUITY_PENALTY - _SEPARATOR_LITERAL_COST
            )
            starts = positions[first[savings > end_costs]]
            stops = positions[last[savings > end_costs] + 1]
            is_continuation[concat_ranges(starts + 1, stops - starts)] = True
            active = np.flatnonzero((savings > 0) & can_merge[last + 1])
            first = first[active]
            last = last[active] + 1
            state = state[active]
            savings = savings[active]
        return is_continuation

    def _read(
        self, states: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance `states` through `prefixes` and return the new states, letter costs and end-of-word costs."""
        costs, letter_costs = np.asarray(self._costs), 0.0
        for symbols in prefixes:
            ngrams = states << _SYMBOL_BITS | symbols
            is_letter = symbols != _GAP
            letter_costs += costs.take(ngrams) * is_letter
            states = np.where(
                is_letter, ngrams & (_NGRAM_TABLE_SIZE >> _SYMBOL_BITS) - 1, states
            )
        return (
            states,
            letter_costs,
            costs.take(states << _SYMBOL_BITS) * (prefixes[-1] == _GAP),
        )

    def _mend(self, span: str) -> str:
        """Decode a span of letters and separators, without rewriting rare words into words with unseen 4-grams."""
        words = re.findall(_WORD, span)
        decoded = self._decode(span, _AMBIGUITY_PENALTY)
        if all(
            map(self._is_familiar, set(re.findall(_WORD, decoded)).difference(words))
        ):
            return decoded
        return (
            re.sub(_WORD, lambda match: self._mended(match[0]), span)
            if len(words) > 1
            else span
        )

    def _is_familiar(self, word: str) -> bool:
        """Return whether every 4-gram of `word` appears in the corpus."""
        ngram = _GAP
        for symbol in (*map(_letter_to_symbol, word), _GAP):
            ngram = (ngram << _SYMBOL_BITS | symbol) % _NGRAM_TABLE_SIZE
            if not self._counted[ngram]:
                return False
        return True

    def _decode(self, span: str, penalty: float = 0.0) -> str:
        """Run Viterbi decoding. A state is the word's last three symbols; a path is a (backpointer, output) pair."""
        if not any(map(str.isalpha, span)):
            return span
        best = {_GAP: (0.0, None)}
        for arcs in _build_lattice(span, penalty):
            next_best = {}
            for state, (path_cost, path) in best.items():
                for output, symbol, repeated_symbol, channel_cost in arcs:
                    if (
                        repeated_symbol is not None
                        and state % (1 << _SYMBOL_BITS) != repeated_symbol
                    ):
                        continue
                    next_state, model_cost = (
                        (state, 0.0) if symbol is None else self._step(state, symbol)
                    )
                    cost = path_cost + channel_cost + model_cost
                    if next_state not in next_best or cost < next_best[next_state][0]:
                        next_best[next_state] = cost, (path, output)
            best = next_best
        _, path = best[
            min(best, key=lambda state: best[state][0] + self._step(state, _GAP)[1])
        ]
        outputs = []
        while path:
            path, output = path
            outputs.append(output)
        return "".join(reversed(outputs))

    def _step(self, state: int, symbol: int) -> tuple[int, float]:
        ngram = state << _SYMBOL_BITS | symbol
        if symbol == _GAP:
            return _GAP, self._costs[ngram] if state != _GAP else 0.0
        return ngram % (_NGRAM_TABLE_SIZE >> _SYMBOL_BITS), self._costs[ngram]


def _build_lattice(
    span: str, penalty: float
) -> Iterator[list[tuple[str, int | None, int | None, float]]]:
    """Yield each character's arcs as (output, output symbol or None, required previous symbol or None, cost)."""
    for pos, char in enumerate(span):
        preceding = span[max(pos - 2, 0) : pos]
        arcs = []
        if char.isalpha():
            arcs.append((char, _letter_to_symbol(char), None, 0.0))
        elif char in LEETSPEAK:
            arcs += [
                (letter, _letter_to_symbol(letter), None, _LEET_SUBSTITUTION_COST)
                for letter in LEETSPEAK[char]
            ]
            ends_sentence = (
                char == "!" and not span[pos + 1 : pos + 3].strip(SEPARATORS).isalnum()
            )
            arcs.append(
                (char, _GAP, None, 0.0 if ends_sentence else _LEET_LITERAL_COST)
            )
        elif char in SEPARATORS and 0 < pos < len(span) - 1:
            arcs += [
                ("", None, None, _SEPARATOR_INSERTION_COST + penalty),
                (char, _GAP, None, _SEPARATOR_LITERAL_COST),
            ]
        else:
            arcs.append((char, _GAP, None, 0.0))
        for letter in _get_candidate_letters(char):
            if preceding and letter in _get_candidate_letters(preceding[-1]):
                is_extra_repeat = len(
                    preceding
                ) == 2 and letter in _get_candidate_letters(preceding[0])
                arcs.append(
                    (
                        "",
                        None,
                        _letter_to_symbol(letter),
                        (
                            _EXTRA_REPEAT_COST
                            if is_extra_repeat
                            else _FIRST_REPEAT_COST + penalty
                        ),
                    )
                )
        yield arcs


def _get_candidate_letters(char: str) -> str:
    return char if char.isalpha() else LEETSPEAK.get(char, "")


def _letter_to_symbol(letter: str) -> int:
    return _SYMBOL_OF_BYTE[min(ord(letter), 0xFF)]


def _leading_symbols(affixes: pa.Array) -> np.ndarray:
    """Encode strings of up to three characters as one row of symbols per position, masking everything after a gap."""
    data, _ = utf8_bytes(pc.utf8_rpad(affixes, _ORDER - 1))
    symbols = np.frombuffer(
        data.tobytes().translate(_SYMBOL_OF_BYTE, _CONTINUATION_BYTES), np.uint8
    )
    return _mask_after_gap(symbols.reshape(-1, _ORDER - 1).T)


def _mask_after_gap(symbols: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        symbols * np.logical_and.accumulate(symbols != _GAP), np.int32
    )


def _extract_ngrams(lowercased: pa.Array) -> np.ndarray:
    """Return the packed 4-gram ending at each letter and at each word end. Words are left-padded with gaps."""
    data, offsets = utf8_bytes(lowercased)
    symbols = (
        np.insert(data, offsets, ord(" "))
        .tobytes()
        .translate(_SYMBOL_OF_BYTE, _CONTINUATION_BYTES)
    )
    symbols = np.frombuffer(bytes(_ORDER - 1) + symbols, np.uint8)
    ngrams = symbols[_ORDER - 1 :].astype(np.int32)
    in_word = True
    for lag in range(1, _ORDER):
        previous = symbols[_ORDER - 1 - lag : -lag] * in_word
        in_word = previous != _GAP
        ngrams |= previous.astype(np.int32) << lag * _SYMBOL_BITS
    return ngrams[ngrams != _GAP]


def _smooth_witten_bell(ngram_counts: np.ndarray) -> np.ndarray:
    """Estimate P(symbol | context) using Witten-Bell interpolation with lower-order models."""
    alphabet_size = 1 << _SYMBOL_BITS
    probs = np.full((1, alphabet_size), 1 / alphabet_size)
    for context_size in range(_ORDER):
        counts = ngram_counts.reshape(
            -1, alphabet_size**context_size, alphabet_size
        ).sum(axis=0)
        num_successors = np.maximum(np.count_nonzero(counts, axis=1, keepdims=True), 1)
        lower_order_probs = np.tile(probs, (len(counts) // len(probs), 1))
        probs = (counts + num_successors * lower_order_probs) / (
            counts.sum(axis=1, keepdims=True) + num_successors
        )
    return probs
