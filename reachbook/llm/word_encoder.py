"""Text encoding with the ``tokenizers`` library, tokenizing each distinct word only once."""

import json
import string
from itertools import chain, compress
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

from reachbook.llm.arrays import (
    split_texts,
    flat_map_distinct,
    to_list_array,
    offsets_from,
    to_python_list,
    to_utf8_buffer,
)
from reachbook.llm.characters import LETTER, byte_classes, translate

# Each task caches token ids for the first words it encounters, which include the frequent ones.
MAX_CACHE_BYTES = 4 << 20

# Pre-BPE steps of lowercasing word tokenizers. None depends on context across whitespace, or
# between a Latin-1 letter and the punctuation that follows it.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}
_BLANKS, _STOPS = " \t\n", ".,:;!?)#$%&*"


class WordEncoder:
    """Wraps any tokenizer from a local JSON file, without special tokens, truncation or padding.

    Falls back to slower full-text encoding unless words are known to be tokenized independently.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _tokenizes_words_independently(json.loads(config_json))
        self._words = pa.array([], pa.string())
        self._ids = self._encode_whole(self._words)
        self.greatest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if self._by_word:
            return flat_map_distinct(_words(texts), self._encode_words)
        return self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = [
            encode(text, add_special_tokens=False).ids for text in to_python_list(texts)
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_words(self, raw_words: pa.Array) -> pa.ListArray:
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, pc.ascii_ltrim(raw_words, _BLANKS)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_new(words.dictionary[num_cached:])]
        )
        if words.dictionary.nbytes <= MAX_CACHE_BYTES:
            self._words, self._ids = words.dictionary, ids
        return ids.take(words.indices[num_cached:])

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words. Alphabetic ones are single pre-tokens, so skip the costly split."""
        tokenizer = self._tokenizer
        to_byte_level = normalizers.ByteLevel().normalize_str
        is_alpha = _is_alphabetic(words)
        normalized = tokenizer.normalizer.normalize_str(
            " ".join(to_python_list(words.filter(is_alpha)))
        )
        is_alpha[is_alpha.copy()] = is_still_alpha = _is_alphabetic(
            pa.array(normalized.split(), pa.string())
        )
        pre_tokens = compress(
            to_byte_level(normalized).split(to_byte_level(" ")), is_still_alpha.tolist()
        )
        tokens = list(map(tokenizer.model.tokenize, pre_tokens))
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.uint32)
        alpha_ids = to_list_array(ids, offsets_from(list(map(len, tokens))))
        all_ids = pa.concat_arrays(
            [alpha_ids, self._encode_whole(words.filter(~is_alpha))]
        )
        return all_ids.take(
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            - 1
        )


def _is_alphabetic(words: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(words)
    non_letter_counts = np.diff(offsets_from(byte_classes(data) != LETTER)[offsets])
    return (non_letter_counts == 0) & (np.diff(offsets) > 0)


def _tokenizes_words_independently(config: dict) -> bool:
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and pre_tokenizers[:-1] == [_WORD_SPLIT]
        and _BYTE_LEVEL_PRE_TOKENIZER.items() <= pre_tokenizers[-1].items()
        and not set(added_token_chars) & set(_BLANKS + _STOPS)
    )


def _words(texts: pa.Array) -> pa.ListArray:
    data, offsets = to_utf8_buffer(texts)

    def char_mask(characters: str) -> np.ndarray:
        return translate(data, np.isin(range(128), list(characters.encode()))).view(
            bool
        )

    is_letter = char_mask(string.ascii_letters)
    is_letter[1:] |= (
        (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    )  # U+00C0-U+00FF except U+00D7 and U+00F7
    is_word_start = np.append(char_mask(_BLANKS), True)
    is_word_start[1:-1] |= is_letter[:-1] & char_mask(_STOPS)[1:]
    is_word_start[offsets] = True
    return split_texts(data, offsets, is_word_start)
