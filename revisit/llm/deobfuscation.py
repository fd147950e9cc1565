"""Deobfuscation of leetspeak, spacing and repetition using a noisy channel and a character language model.

Each character in a suspicious span can be kept, replaced with a lookalike letter, or deleted. Viterbi
decoding finds the path through this lattice that minimises the combined channel and language model
cost. The model is trained on the non-suspicious words of the whole corpus.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cache, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.llm.batches import Batches, MemoCache, slice_by_weight, byte_sizes, map_batches_to_rows
from revisit.llm.corpus import sanitise_utf8
from revisit.llm.hashing import sorted_distinct, run_start_mask
from revisit.sources.workspace import materialize

# Symbols mapped to the letters they may represent, and separators inserted between letters to obfuscate a word.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "!": "i", "$": "s", "(": "c", "*": "aeiou", "+": "t", "@": "a", "|": "il", "€": "e",
}
SPACERS = " .-_*~\u00ad\u200b\u200c\u200d"
_PUNCTUATION = " .,;:!?'\"()-"

# Channel costs, as negative log probabilities.
_LOOKALIKE_COST = 2.0
_SPACER_COST = 1.5
_UNEXPECTED_SYMBOL_COST = 3.0
_STRETCHED_COST = 0.3
_DOUBLED_COST = 6.0
# Repeating a character over five times adds no candidates. Spans longer than any word are decoded in chunks.
_LONG_RUN = re.compile(r"((.)\2{4})\2++")
_LATTICE_LENGTH = 1000

# N-grams are packed into integers, last character in the lowest bits. Codes can collide in very large scripts.
_ORDER, _CODE_BITS = 5, 12
_CODE_MASK = (1 << _CODE_BITS) - 1
_BOUNDARY = " "
_BACKOFF_WEIGHT = 2.0
_UNSEEN_CHARACTER_PROB = 1e-4
_SCAN_BYTES = 1 << 17
_NGRAMS_PER_FLUSH = 1 << 21

_LETTER, _DIGIT, _SPACE, _SIGN, _SPACER = (1 << bit for bit in range(5))


@cache
def _get_character_classes() -> np.ndarray:
    """Return a lookup table of character class bitmasks, indexed by code point."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    predicates = {_LETTER: np.strings.isalpha, _DIGIT: np.strings.isdigit, _SPACE: np.strings.isspace}
    classes = sum(predicate(characters) * np.uint8(bit) for bit, predicate in predicates.items())
    classes[list(map(ord, LOOKALIKES))] |= _SIGN
    classes[list(map(ord, SPACERS.strip()))] |= _SPACER
    return classes


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _normalise_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).lower()


def _mask_non_letter_code_points(code_points: np.ndarray) -> np.ndarray:
    return np.where(_get_character_classes().take(code_points) & _LETTER, code_points, ord(_BOUNDARY))


def mask_non_letters(text: str) -> str:
    """Replace every non-letter character with a space."""
    return _mask_non_letter_code_points(_to_code_points(text)).tobytes().decode("utf-32-le")


def find_suspicious_spans(text: str) -> list[tuple[int, int]]:
    """Return the (start, stop) offsets of potentially obfuscated spans.

    A span is either three or more spaced-out characters, or a word containing a lookalike symbol, an
    internal spacer, or the same letter three times in a row.
    """
    code_points = _to_code_points(f"\n{text}\n\n\n\n\n")
    classes = _get_character_classes().take(code_points)

    def peek(offset: int, values: np.ndarray) -> np.ndarray:
        return values[1 + offset : 1 + offset + len(text)]

    is_letter, is_space, is_symbol, is_spacer = (classes & bit > 0 for bit in (_LETTER, _SPACE, _SIGN, _SPACER))
    is_tripled = (peek(0, code_points) == peek(1, code_points)) & (peek(0, code_points) == peek(2, code_points))
    is_obfuscated = peek(1, is_symbol & (code_points != ord("!"))) | peek(1, is_spacer) & ~peek(2, is_space) | is_tripled
    precedes_space = ~is_space[:-1] & (code_points[1:] == ord(" "))
    third_is_isolated = ~peek(4, is_space) & (peek(5, classes) & (_LETTER | _DIGIT) == 0)
    is_spaced_out = peek(-1, is_space) & peek(0, precedes_space) & peek(2, precedes_space) & third_is_isolated
    flagged_positions = np.flatnonzero(peek(0, is_letter) & is_obfuscated | peek(0, is_symbol) & peek(1, is_letter) | is_spaced_out)
    if not len(flagged_positions):
        return []
    peek(1, is_space)[is_spaced_out] = peek(3, is_space)[is_spaced_out] = False
    boundaries = np.flatnonzero(is_space) - 1
    stop_indices = sorted_distinct(np.searchsorted(boundaries, flagged_positions))
    return list(zip((boundaries[stop_indices - 1] + 1).tolist(), boundaries[stop_indices].tolist()))


def _extract_packed_ngrams(text: str) -> np.ndarray:
    """Return the n-gram ending at each letter and word end outside suspicious spans. N-grams never span words."""
    code_points = _mask_non_letter_code_points(_to_code_points(f"{text} "))
    for start, stop in find_suspicious_spans(text):
        code_points[start:stop] = ord(_BOUNDARY)
    code_points = np.pad(code_points, (_ORDER - 1, 0), constant_values=ord(_BOUNDARY))
    codes, is_letter = (code_points % _CODE_MASK + 1).astype(np.int64), code_points != ord(_BOUNDARY)
    ngrams = codes
    for length in range(2, _ORDER + 1):
        keep_context = is_letter[length - 1 :] if length < _ORDER else True
        ngrams = (ngrams[:-1] << _CODE_BITS) * keep_context | codes[length - 1 :]
    return ngrams[is_letter[_ORDER - 1 :] | is_letter[_ORDER - 2 : -1]]


def _count_ngrams(batches: Batches) -> Iterator[tuple]:
    def merge_counts(partial_counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(ngrams)
        starts = np.flatnonzero(run_start_mask(ngrams[order]))
        return ngrams[order[starts]], np.add.reduceat(counts[order], starts)

    pending = []
    for batch in batches:
        for chunk in slice_by_weight(byte_sizes(batch["text"]), _SCAN_BYTES):
            pending.append(np.unique_counts(_extract_packed_ngrams(_normalise_text("\n".join(batch["text"][chunk].to_pylist())))))
            if sum(len(ngrams) for ngrams, _ in pending) > _NGRAMS_PER_FLUSH:
                yield merge_counts(pending)
                pending = []
    if pending:
        yield merge_counts(pending)


def count_character_ngrams(docs: DataFrame, min_fraction: float = 1e-6) -> dict[int, int]:
    """Build a character language model by counting n-grams in the non-suspicious words of all texts.

    An n-gram is retained if it occurs at ``min_fraction`` or more of all positions. Pruned n-grams back off to
    shorter contexts. This limits the model to 1 / ``min_fraction`` entries per length, regardless of corpus size.
    """
    partial_counts = map_batches_to_rows(docs.select(sanitise_utf8("text").alias("text")), _count_ngrams, "gram array<long>, n array<long>")
    max_order_counts = partial_counts.selectExpr("inline(arrays_zip(gram, n))").groupBy("gram").agg(F.sum("n").alias("n"))
    max_order_counts = materialize(max_order_counts)
    total_count = max_order_counts.agg(F.sum("n")).first()[0] or 0
    suffix_exprs = ", ".join(f"gram & {(1 << length * _CODE_BITS) - 1}" for length in range(1, _ORDER + 1))
    ngrams = max_order_counts.selectExpr(f"explode(array_distinct(array({suffix_exprs}))) AS gram", "n")
    counts = ngrams.groupBy("gram").agg(F.sum("n").alias("n"))
    frequent_ngrams = counts.where(F.col("n") >= min_fraction * total_count).toArrow()
    return dict(zip(frequent_ngrams["gram"].to_pylist(), frequent_ngrams["n"].to_pylist()))


class Deobfuscator:
    """Decodes obfuscated text using the language model from :func:`count_character_ngrams`."""

    def __init__(self, ngram_counts: Mapping[int, int]):
        self._grams, self._listed = ngram_counts, Counter()
        for ngram, count in ngram_counts.items():
            self._listed[ngram >> _CODE_BITS] += count
        self._surprise = MemoCache(lambda ngram: -math.log(self._probability(ngram)), 16 << 20)
        self._decoded = MemoCache(self.decode, 16 << 20)

    def _probability(self, ngram: str) -> float:
        """Return the probability of the last character given its context, interpolated with lower orders."""
        lower_order_prob = self._probability(ngram[1:]) if len(ngram) > 1 else _UNSEEN_CHARACTER_PROB
        packed = reduce(lambda acc, character: acc << _CODE_BITS | ord(character) % _CODE_MASK + 1, ngram, 0)
        retained_count = self._listed[packed >> _CODE_BITS]
        backoff = _BACKOFF_WEIGHT + max(self._grams.get(packed >> _CODE_BITS, 0) - retained_count, 0)
        return (self._grams.get(packed, 0) + backoff * lower_order_prob) / (retained_count + backoff)

    @staticmethod
    def _readings(character: str, previous: str, repeat_cost: float) -> Iterator[tuple[str, str, float]]:
        """Yield a character's lattice arcs as (output, language model input, channel cost)."""
        is_letter = character.isalpha()
        for letter in character if is_letter else LOOKALIKES.get(character, ""):
            yield letter, letter, 0.0 if is_letter else _LOOKALIKE_COST
            if letter == previous:
                yield "", "", repeat_cost
        if character in SPACERS and previous != _BOUNDARY:
            yield "", "", _SPACER_COST
        if not is_letter:
            cost = 0.0 if character in _PUNCTUATION else min(_UNEXPECTED_SYMBOL_COST, 3 * repeat_cost)
            yield character, "" if previous == _BOUNDARY else _BOUNDARY, cost

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span. Viterbi states are model contexts; paths are linked lists."""
        states: dict[str, tuple[float, tuple]] = {_BOUNDARY: (0.0, ())}
        for position, character in enumerate(span):
            is_elongated = character * 3 in span[max(position - 2, 0) : position + 3]
            repeat_cost = _STRETCHED_COST if is_elongated else _DOUBLED_COST
            previous_states, states = states, {}
            for context, (path_cost, path) in previous_states.items():
                for output, model_input, cost in self._readings(character, context[-1], repeat_cost):
                    cost += path_cost + (self._surprise[context + model_input] if model_input else 0.0)
                    state = _BOUNDARY if model_input == _BOUNDARY else (context + model_input)[1 - _ORDER :]
                    if state not in states or cost < states[state][0]:
                        states[state] = cost, (output, path)
        final_state = min(states, key=lambda state: states[state][0] + (state != _BOUNDARY) * self._surprise[state + _BOUNDARY])
        path, reversed_output = states[final_state][1], []
        while path:
            output, path = path
            reversed_output.append(output)
        return "".join(reversed(reversed_output))

    def restore(self, text: str) -> str:
        """NFKC-normalise and lower-case the text, then decode the spans from :func:`find_suspicious_spans`."""
        text, parts, cursor = _normalise_text(text), [], 0
        for start, stop in find_suspicious_spans(text):
            span = _LONG_RUN.sub(r"\1", text[start:stop])
            chunks = (span[offset : offset + _LATTICE_LENGTH] for offset in range(0, len(span), _LATTICE_LENGTH))
            parts += text[cursor:start], *map(self._decoded.__getitem__, chunks)
            cursor = stop
        return "".join([*parts, text[cursor:]])
