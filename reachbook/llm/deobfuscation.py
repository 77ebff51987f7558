"""Restore words obfuscated to evade filters, using a noisy channel model.

Writers may substitute look-alike characters (``1d10t``), separate letters with spaces or punctuation
(``i d i o t``, ``i/d/i/o/t``) or repeat them (``iddiooot``). Each character in a span therefore has
several candidate decodings, each with a cost, which together form a lattice. The Viterbi algorithm
finds the most likely path under those costs and a character language model trained on the corpus.
Leaving a character unchanged is always a candidate, so text typical of the corpus is preserved.

Most spans have no alternative decoding. Most of the rest only contain a double letter, and are
decoded only if the language model's gain from dropping it exceeds the channel cost.
"""

import re
import string
import unicodedata
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachbook.llm.arrays import (
    split_texts,
    to_list_array,
    list_offsets,
    to_python_list,
    to_utf8_buffer,
)
from reachbook.llm.batches import select_id_and_text, map_texts, sliced
from reachbook.llm.characters import code_points, translate

# Maps leetspeak digits and special characters to the letters they can represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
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
# Look-alikes that are also used as separators between letters.
SEPARATOR_SIGNS = "*|+"

# Channel costs for each candidate decoding, as negative log-probabilities.
LOOK_ALIKE_COST = 1.5
# Costs of dropping a repeated character from a run of three or more, and from a run of two.
STRETCH_COST = 0.3
DOUBLING_COST = 7.0
# Costs of dropping an isolated separator, and of keeping one that repeats between single characters.
SPLIT_COST = 2.0
SERIES_BREAK_COST = 3.0
# Cost of keeping a non-letter inside a span, since the model only sees it as a word boundary.
SIGN_COST = 5.0

NGRAM_ORDER = 4
# Model vocabulary: a word boundary, a to z, and one symbol shared by all non-ASCII characters.
_BREAK, _FOREIGN, _SYMBOLS = 0, 27, 28
_CONTEXTS = _SYMBOLS ** (NGRAM_ORDER - 1)
_LETTER_SYMBOLS = {
    letter: symbol for symbol, letter in enumerate(string.ascii_lowercase, 1)
}

_SIGNS = re.escape("".join(LOOK_ALIKES))
_GAP = rf"[^\pL\pM\pN{_SIGNS}]+"
_LEET = f"[{re.escape(''.join(LOOK_ALIKES).replace('*', ''))}]"
# Matches a look-alike next to a letter, asterisks or separators between letters, or a series of
# separated characters.
_SIGNS_OR_GAPS = "|".join(
    [
        rf"\pL{_LEET}|{_LEET}\pL",
        rf"\pL(?:{_GAP}|\*)+\pL",
        rf"(?:[\pL{_SIGNS}]{_GAP}){{2}}[\pL{_SIGNS}]",
    ]
)


class CharacterModel:
    """Character 4-gram language model with Witten-Bell smoothing."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape((_SYMBOLS,) * NGRAM_ORDER).astype(float)
        probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for backoff in range(NGRAM_ORDER - 1, -1, -1):
            order_counts = counts.sum(axis=tuple(range(backoff)))
            num_types = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
            probs = (order_counts + num_types * probs) / (
                order_counts.sum(axis=-1, keepdims=True) + num_types
            )
        self._costs = -np.log(probs).astype(np.float32).ravel()

    def restore(self, texts: pa.Array) -> pa.StringArray:
        """Lowercase the texts and replace each span with its most likely decoding."""
        spans = _split_into_spans(pc.utf8_lower(texts))
        encoded = spans.flatten().dictionary_encode()
        needs_decoding = pc.or_(
            pc.match_substring_regex(encoded.dictionary, _SIGNS_OR_GAPS),
            self._has_unlikely_repeat(encoded.dictionary),
        )
        decoded = map(
            self.decode, to_python_list(encoded.dictionary.filter(needs_decoding))
        )
        restored = pc.replace_with_mask(
            encoded.dictionary, needs_decoding, pa.array(decoded, "string")
        )
        return pc.binary_join(
            to_list_array(restored.take(encoded.indices), list_offsets(spans)), ""
        )

    def decode(self, span: str) -> str:
        """Viterbi-decode a span's lattice, using the last three symbols as the state."""
        costs = memoryview(self._costs)
        states = {_BREAK: (0.0, None)}
        for candidates in _build_lattice(span):
            next_states = {}
            for context, (path_cost, path) in states.items():
                for output, symbol, cost in candidates:
                    if symbol is None and context == _BREAK:
                        continue
                    next_context, cost = context, cost + path_cost
                    if symbol is not None and (symbol or context):
                        ngram = context * _SYMBOLS + symbol
                        next_context = ngram % _CONTEXTS if symbol else _BREAK
                        cost = cost + costs[ngram]
                    if (
                        next_context not in next_states
                        or cost < next_states[next_context][0]
                    ):
                        next_states[next_context] = cost, (output, path)
            states = next_states
        backtrace, path = [], states[_BREAK][1]
        while path:
            output, path = path
            backtrace.append(output)
        return "".join(reversed(backtrace))

    def _has_unlikely_repeat(self, spans: pa.Array) -> np.ndarray:
        """Flag spans where the gain from dropping a repeated letter exceeds the channel cost."""
        codes = code_points(
            "\0".join(to_python_list(pc.replace_substring(spans, "\0", " ")))
        )
        symbols = np.pad(_symbols(codes), NGRAM_ORDER)
        is_repeat = np.append(False, codes[1:] == codes[:-1]) & (
            symbols[NGRAM_ORDER:-NGRAM_ORDER] != _BREAK
        )
        positions = np.flatnonzero(is_repeat)
        windows = symbols[positions + np.arange(1, 2 * NGRAM_ORDER)[:, None]]
        keep_cost, drop_cost = (
            (self._costs[ngrams] * (ngrams > 0)).sum(axis=0)
            for ngrams in map(
                _encode_ngrams, (windows, np.delete(windows, NGRAM_ORDER - 1, axis=0))
            )
        )
        unlikely_positions = positions[
            is_repeat[positions - 1] | (keep_cost - drop_cost > DOUBLING_COST)
        ]
        span_indices = np.searchsorted(np.flatnonzero(codes == 0), unlikely_positions)
        return np.bincount(span_indices, minlength=len(spans)) > 0


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a model on within-word character n-grams, of which at most 28 ** 4 are distinct."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SYMBOLS**NGRAM_ORDER, np.int64)
        for batch in sliced(batches):
            counts += count_ngrams(batch["text"])
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_partition_ngrams, "gram long, n long")
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_SYMBOLS**NGRAM_ORDER, np.int64)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return CharacterModel(counts)


def restore_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``restored`` text. Null texts become empty strings."""
    return map_texts(
        select_id_and_text(docs),
        lambda texts: [model.restore(texts)],
        "restored string",
    )


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count character n-grams, resetting the context at each word boundary."""
    data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], ord(" "))
    counts = np.bincount(
        _encode_ngrams(_symbols(data[data >> 6 != 0b10])),
        minlength=_SYMBOLS**NGRAM_ORDER,
    )
    counts[_BREAK] = 0
    return counts


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its context as a single integer, along the first axis."""
    ngrams = symbols.astype(np.int32)
    in_word = symbols[:-1] > 0
    for _ in range(NGRAM_ORDER - 1):
        ngrams[1:] = ngrams[:-1] * in_word * _SYMBOLS + symbols[1:]
    return ngrams


def _symbols(codes: np.ndarray) -> np.ndarray:
    table = np.array([_encode_character(chr(code)) for code in range(128)] + [_FOREIGN])
    return translate(np.minimum(codes, 128).astype(np.uint8, copy=False), table)


def _encode_character(character: str) -> int:
    return _LETTER_SYMBOLS.get(character, _FOREIGN if character.isalpha() else _BREAK)


def _is_gap(character: str) -> bool:
    return (
        unicodedata.category(character)[0] not in "LMN" and character not in LOOK_ALIKES
    )


def _build_lattice(span: str) -> Iterator[list[tuple[str, int | None, float]]]:
    """Yield the (output, symbol, cost) candidates for each character or run of separators.

    A candidate whose symbol is ``None`` is a deletion, which is only allowed inside a word.
    """
    tokens = []
    for is_gap, run in groupby(span, _is_gap):
        tokens += ["".join(run)] if is_gap else run
    trailing_gap = tokens.pop() if tokens and _is_gap(tokens[-1][0]) else ""
    last_letter_idx = max(
        (i for i, token in enumerate(tokens) if token.isalpha()), default=0
    )
    for i, token in enumerate(tokens):
        symbol = _encode_character(token)
        window = tokens[max(i - 2, 0) : i + 3]
        if (_is_gap(token[0]) or token in SEPARATOR_SIGNS) and 0 < i < len(tokens) - 1:
            in_series = token in tokens[max(i - 2, 0) : i - 1] + tokens[i + 2 : i + 3]
            keep_cost, drop_cost = (
                (SERIES_BREAK_COST, 0.0) if in_series else (0.0, SPLIT_COST)
            )
            candidates = [(token, _BREAK, keep_cost), ("", None, drop_cost)]
        else:
            # Trailing punctuation has no cost, and a trailing run of one look-alike is penalized once.
            is_punctuation = (
                token in ("!", *tokens[i + 1 : i + 2]) or token not in LOOK_ALIKES
            )
            is_zero_cost = symbol or (is_punctuation and i > last_letter_idx)
            candidates = [(token, symbol, 0.0 if is_zero_cost else SIGN_COST)]
            if i and token == tokens[i - 1]:
                is_elongated = token * 3 in "".join(window)
                candidates.append(
                    ("", None, STRETCH_COST if is_elongated else DOUBLING_COST)
                )
        for letter in LOOK_ALIKES.get(token, ""):
            candidates.append((letter, _LETTER_SYMBOLS[letter], LOOK_ALIKE_COST))
        yield candidates
    yield [(trailing_gap, _BREAK, 0.0)]


def _split_into_spans(texts: pa.Array) -> pa.ListArray:
    """Split texts before each word, except between single characters, which may spell out a word."""
    data, offsets = to_utf8_buffer(texts)
    is_start = np.append(True, data <= ord(" "))
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)[:-1]
    ascii_mask = [not _is_gap(chr(byte)) for byte in range(128)]
    is_character = translate(data, np.array(ascii_mask + [False] * 64 + [True] * 64))
    char_counts = np.add.reduceat(is_character, starts, dtype=np.int32)
    is_start[starts[char_counts == 0]] = False
    starts = starts[char_counts > 0]
    is_single_char = char_counts[char_counts > 0] == 1
    in_same_text = np.diff(np.searchsorted(offsets, starts, "right")) == 0
    is_start[starts[1:][is_single_char[:-1] & is_single_char[1:] & in_same_text]] = (
        False
    )
    is_start[offsets] = True
    return split_texts(data, offsets, is_start)
