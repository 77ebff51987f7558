"""Byte-level BPE encoding and decoding of documents, without a shuffle.

Token ids and decoded text match the ``tokenizers`` library without added special tokens,
truncation or padding. A special token that appears in the text is encoded as its id.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reachbook.errors import InputError
from reachbook.llm.arrays import (
    flat_map_distinct,
    to_list_array,
    list_offsets,
    to_python_list,
)
from reachbook.llm.batches import select_id_and_text, map_texts
from reachbook.llm.merges import MergeTable
from reachbook.llm.pretokens import pre_tokenize

_PLAIN_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_UNSUPPORTED = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class ByteTokenizer:
    """A plain byte-level BPE tokenizer, as returned by ``load_tokenizer``."""

    def __init__(self, config: dict):
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        symbols = _byte_symbols()
        self._merges = MergeTable(
            [vocab[symbol] for symbol in symbols],
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        byte_decoder = {ord(symbol): byte for byte, symbol in enumerate(symbols)}
        id_to_bytes = {i: token.encode() for token, i in self._special_ids.items()}
        id_to_bytes |= {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in vocab.items()
            if i not in id_to_bytes
        }
        # The last entry is an empty sentinel for out-of-vocabulary ids.
        self._pieces = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], pa.binary()
        )

    def pre_tokenize(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens, which can be encoded independently of their context."""
        return pre_tokenize(texts, self._special_ids)

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return np.where(
            self._special_places(pre_tokens) >= 0, 1, self._merges.count(pre_tokens)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, applying merges once per distinct pre-token."""
        return flat_map_distinct(self.pre_tokenize(texts), self._encode_pre_tokens)

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each id list to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        token_bytes = self._pieces.take(np.minimum(flat_ids, len(self._pieces) - 1))
        text_bytes = pc.binary_join(
            to_list_array(token_bytes, list_offsets(token_ids)), pa.scalar(b"")
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in to_python_list(text_bytes)],
            "string",
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        merged_ids = self._merges.encode(pre_tokens)
        special_ids = pa.array(
            [[i] for i in self._special_ids.values()], merged_ids.type
        )
        special_indices = self._special_places(pre_tokens)
        take_indices = np.where(
            special_indices >= 0,
            len(merged_ids) + special_indices,
            np.arange(len(merged_ids)),
        )
        return pa.concat_arrays([merged_ids, special_ids]).take(take_indices)

    def _special_places(self, pre_tokens: pa.Array) -> np.ndarray:
        special_tokens = pa.array(list(self._special_ids), pre_tokens.type)
        return pc.index_in(pre_tokens, special_tokens).fill_null(-1).to_numpy()


def load_tokenizer(path: str) -> ByteTokenizer:
    """Load a local ``tokenizers`` JSON file, rejecting options that would change the token ids."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
    if (
        "merges" not in model
        or config["normalizer"]
        or not _PLAIN_PRE_TOKENIZER.items() <= pre_tokenizer.items()
        or any(model.get(option) for option in _UNSUPPORTED)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise InputError(f"{path} is not a plain byte-level BPE tokenizer")
    return ByteTokenizer(config)


def encode_documents(
    docs: DataFrame, tokenizer: ByteTokenizer, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row. Null or empty text yields an empty list.

    If ``decode`` is set, the same pass adds a ``decoded`` column to verify a lossless round trip.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = tokenizer.encode(texts)
        return [token_ids, tokenizer.decode(token_ids)] if decode else [token_ids]

    output_ddl = "token_ids array<int>" + (", decoded string" if decode else "")
    return map_texts(select_id_and_text(docs), encode_batch, output_ddl)


def decode_documents(encoded_docs: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text``. Null lists and ids yield no text."""

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(tokenizer.decode, batches)

    return encoded_docs.select("doc_id", decode_udf("token_ids").alias("text"))


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: itself if visible in Latin-1, else from U+0100 up."""
    fallback_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]
