"""Tests for BPE encoding, token counts and token files against the tokenizers library."""

import itertools
import math
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachbook.errors import InputError
from reachbook.llm import batches, queries
from reachbook.llm.bpe import decode_documents, encode_documents, load_tokenizer
from reachbook.llm.elias_fano import EliasFano, encode_ascending
from reachbook.llm.token_counts import count_tokens
from reachbook.llm.token_files import TokenPart, read_token_files, write_token_files
from reachbook.llm.word_encoder import WordEncoder
from tests.llm.corpus import make_numbered_documents, get_executed_plan
from tests.support.compare import assert_rows_equal, collect_dicts, make_df
from tests.support.metrics import steps_run

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    " ",
    "　",
    "\x1c",
    "\x85",
    "'",
    "'s",
    "'re",
    "'l",
    "l",
    "'S",
    "a",
    "the",
    "É",
    "é",
    "́",
    "ΟΔΟΣ",
    "İ",
    "1",
    "²",
    "٣",
    ".",
    ",",
    "!",
    "🙂",
    "日本",
    "\U00010d50",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|endof",
    "text|>",
    "<|startoftext|>",
    "ab" * 30,
    "×",
    "ß",
    "\u0958",
    "$",
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
    ).map("".join),
    max_size=12,
)
thorough_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def encode_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(queries.vocabulary_path(queries.WORD_VOCABULARY))


@thorough_settings
@given(TEXTS_STRATEGY)
def test_encode_matches_reference_and_round_trips(tokenizer, byte_library, texts):
    encoded = tokenizer.encode(pa.array(["sliced off", *texts])[1:])
    assert encoded.to_pylist() == [
        encode_token_ids(byte_library, text) for text in texts
    ]
    assert tokenizer.decode(encoded).to_pylist() == texts


def test_encodes_words_above_and_below_heap_threshold(tokenizer, byte_library):
    stems = ("a", "ab", "=", " ", "é", "interesting", "0123")
    words = [(stem * size)[:size] for stem in stems for size in range(1, 130)]
    assert tokenizer.encode(pa.array(words)).to_pylist() == [
        encode_token_ids(byte_library, w) for w in words
    ]


@thorough_settings
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference_for_arbitrary_ids(tokenizer, byte_library, ids):
    decoded = tokenizer.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert decoded == [byte_library.decode(ids, skip_special_tokens=False)]


def test_rejects_tokenizer_that_is_not_plain_byte_level():
    with pytest.raises(InputError, match="not a plain byte-level"):
        load_tokenizer(queries.vocabulary_path(queries.WORD_VOCABULARY))


def test_slices_cover_each_text_once_with_bounded_size(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["x" * size for size in (3, 0, 8, 50, 1, 9, 9, 0)]
    chunks = [texts[row_slice] for row_slice in batches.iter_slices(pa.array(texts))]
    assert sum(chunks, []) == texts and all(
        len("".join(chunk[:-1])) <= 10 for chunk in chunks
    )


def test_arrow_batches_are_roughly_bounded_by_slice_size(spark):
    def get_batch_sizes(arrow_batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in arrow_batches)

    docs = spark.range(0, 1_000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('x', 10000) AS text"
    )
    sizes_df = batches.select_id_and_text(docs).mapInArrow(
        get_batch_sizes, "bytes long"
    )
    assert (
        max(row["bytes"] for row in collect_dicts(sizes_df)) < 1.1 * batches.SLICE_BYTES
    )


def test_documents_round_trip_without_shuffle(docs, rows, tokenizer, byte_library):
    encoded_df = encode_documents(docs, tokenizer)
    assert_rows_equal(
        encoded_df, [(i, encode_token_ids(byte_library, text)) for i, text in rows]
    )
    assert_rows_equal(
        decode_documents(encoded_df, tokenizer), [(i, text or "") for i, text in rows]
    )
    assert "Exchange" not in get_executed_plan(encoded_df)


def test_decode_ignores_null_arrays_and_invalid_ids(spark, tokenizer):
    encoded_df = make_df(
        spark, "doc_id bigint, token_ids array<int>", [(1, None), (2, [None, 64, -5])]
    )
    assert_rows_equal(decode_documents(encoded_df, tokenizer), [(1, ""), (2, "a")])


def test_sample_digests_match_reference(spark, sample_dir, sample_texts, byte_library):
    def build_expected_row(doc_id, text):
        ids = encode_token_ids(byte_library, text)
        digests = (
            sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    expected = itertools.starmap(build_expected_row, sample_texts.items())
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("common_pre_tokens", [0, 5])
def test_token_counts_are_independent_of_common_pre_tokens(
    spark, tokenizer, byte_library, common_pre_tokens
):
    texts = ["".join(EDGE_CASE_FRAGMENTS[start::3]) * 2 for start in range(20)]
    assert_rows_equal(
        count_tokens(
            make_numbered_documents(spark, texts), tokenizer, common_pre_tokens
        ),
        [
            (i, len(text.encode()), len(encode_token_ids(byte_library, text)))
            for i, text in enumerate(texts)
        ],
    )


def test_counts_tokens_for_edge_case_rows(docs, rows, tokenizer, byte_library):
    expected = [
        (i, len((t or "").encode()), len(encode_token_ids(byte_library, t)))
        for i, t in rows
    ]
    assert_rows_equal(count_tokens(docs, tokenizer), expected)


def test_sample_token_counts_match_reference(
    spark, sample_dir, sample_texts, byte_library
):
    counts = {
        i: len(encode_token_ids(byte_library, text)) for i, text in sample_texts.items()
    }
    expected = [
        (i, len(sample_texts[i].encode()), n, n > 512) for i, n in counts.items()
    ]
    assert_rows_equal(queries.token_counts(spark, sample_dir), expected)


@thorough_settings
@given(TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(encoder, word_library, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        encode_token_ids(word_library, text) for text in texts
    ]


def test_cross_word_tokenizer_falls_back_to_full_text_encoding(byte_library):
    text = "".join(EDGE_CASE_FRAGMENTS)
    encoded = WordEncoder(queries.vocabulary_path(queries.BYTE_VOCABULARY)).encode(
        pa.array([text])
    )
    assert encoded.to_pylist() == [encode_token_ids(byte_library, text)]


@pytest.mark.parametrize("count", [1, 2, 256, 257, 3_000])
@pytest.mark.parametrize("largest_gap", [0, 1, 2_000, 2**40])
def test_elias_fano_round_trips_within_size_bound(count, largest_gap):
    values = np.cumsum(
        np.random.default_rng(count).integers(largest_gap + 1, size=count)
    )
    encoded = encode_ascending(values)
    sequence = EliasFano(encoded)
    assert sequence.select(0, len(sequence)).tolist() == values.tolist()
    assert [sequence.select(i, i + 1)[0] for i in range(count)] == values.tolist()
    assert (
        8 * len(encoded) <= count * (2.2 + math.log2(max(values[-1] / count, 1))) + 160
    )
    with pytest.raises(IndexError):
        sequence.select(count, count + 1)


def test_edge_case_rows_round_trip_through_token_files(
    spark, docs, rows, encoder, word_library, tmp_path
):
    output_dir = str(tmp_path / "to be [read]")
    write_token_files(docs, output_dir, encoder, end_id=70_000)
    actual = collect_dicts(read_token_files(spark, output_dir).orderBy("start"))
    assert sorted(str((row["doc_id"], row["token_ids"])) for row in actual) == sorted(
        str((i, [*encode_token_ids(word_library, text), 70_000])) for i, text in rows
    )
    sorted_doc_ids = sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [row["doc_id"] for row in actual] == sorted_doc_ids
    with pytest.raises(InputError, match="already holds"):
        write_token_files(docs, output_dir, encoder, end_id=1)


def test_token_files_are_flat_arrays_with_random_access(
    spark, encoder, word_library, tmp_path
):
    texts = [f"text number {n} " * (n % 7) for n in range(100)]
    expected = [[*encode_token_ids(word_library, text), 1] for text in texts]
    write_token_files(
        make_numbered_documents(spark, texts), str(tmp_path), encoder, end_id=1
    )
    files = sorted(Path(tmp_path, "parts").glob("*.ids"))
    flat_ids = np.concatenate([np.fromfile(file, "<u2") for file in files])
    assert flat_ids.tolist() == sum(expected, [])

    part = TokenPart(str(tmp_path / "parts"), files[-1].stem, id_bytes=2)
    assert part.read(3, 4)[1].to_pylist() == [expected[part.doc_ids[3].as_py()]]

    # Simulate a partial file left behind by a failed task.
    (tmp_path / "parts" / "000000-lost.ids").write_bytes(b"\x01")
    assert read_token_files(spark, str(tmp_path)).count() == len(texts)


def test_sample_token_files_match_reference(
    spark, sample_dir, sample_texts, word_library
):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*encode_token_ids(word_library, text), 1], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(queries.token_file_contents(spark, sample_dir), expected)


def test_skewed_long_pre_token_is_salted(spark, tokenizer, byte_library):
    text = "title\n" + "=" * 80
    docs = spark.range(25_000).selectExpr("id AS doc_id", f"'{text}' AS text")
    with steps_run(spark, "Generate") as operators:
        counts_df = count_tokens(docs, tokenizer).groupBy("n_tokens").count()
        assert_rows_equal(counts_df, [(len(byte_library.encode(text).ids), 25_000)])
    assert [operator.counts["number of output rows"] for operator in operators] == [3]
