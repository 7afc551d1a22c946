"""Tests for tokenization, byte-level BPE and token files against the reference tokenizers."""

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, ids_of, generate_text
from triplemill.llm import byte_bpe
from triplemill.llm.token_files import load_shard, read_token_files, write_token_files
from triplemill.llm.tokenizing import TextEncoder, resolve_vocabulary_path

TEXT_FRAGMENTS = (
    *" \n\t'sSteé1.,<Σ漢🙂\u00a0\u0301\u2003\x1c\ufdd0",
    "'ll",
    " the",
    "<|endoftext|>",
)
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


def reference_encoding(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
def test_fragment_encoding_matches_full_text_encoding(name, prefix_space):
    tokenizer = reference_tokenizer(name)
    if prefix_space:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = TextEncoder(tokenizer.to_str(), end_id=9)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(EDGE_CASE_TEXTS | st.text(), min_size=1, max_size=4))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 9] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_reference()


def test_merge_word_matches_tiktoken(ranks):
    unsplit_encoding = reference_encoding(ranks, "(?s).+")

    @settings(max_examples=300, deadline=None)
    @given(st.text(min_size=1) | st.text("abe=- ", min_size=1, max_size=80))
    def assert_matches_reference(word):
        assert byte_bpe.merge_word(
            word.encode(), ranks
        ) == unsplit_encoding.encode_ordinary(word)

    assert_matches_reference()


@pytest.mark.parametrize("block_bytes", [1, byte_bpe.BLOCK_BYTES])
def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, corpus, ranks, block_bytes
):
    encoded_df = byte_bpe.encode_documents(
        corpus(EDGE_CASE_ROWS), ranks, block_bytes=block_bytes
    )
    decoded_df = encoded_df.withColumn(
        "text", byte_bpe.decode_ids(spark, F.col("ids"), ranks)
    )
    encode = reference_encoding(ranks).encode_ordinary
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert_rows_equal(
        decoded_df,
        [(i, np.array(encode(t), "<u4").tobytes(), t.encode()) for i, t in texts],
    )


def test_splitting_matches_tiktoken_for_all_unicode_letters_and_digits(corpus, ranks):
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    # The contraction is split off only if the preceding character is classed as a letter or digit.
    texts = [
        "'s ".join(characters[i : i + 500]) + "'s"
        for i in range(0, len(characters), 500)
    ]
    encoded = dict(
        collect_rows(byte_bpe.encode_documents(corpus(list(enumerate(texts))), ranks))
    )
    encode = reference_encoding(ranks).encode_ordinary
    assert [
        i for i, text in enumerate(texts) if ids_of(encoded[i]) != encode(text)
    ] == []


def test_texts_are_exploded_only_once(corpus, ranks):
    encoded_df = byte_bpe.encode_documents(corpus([(1, "some text")]), ranks)
    encoded_df.collect()
    assert (
        "ReusedExchange" in encoded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_each_distinct_word_is_merged_once_across_blocks(ranks, monkeypatch):
    merged_words = []
    monkeypatch.setattr(
        byte_bpe, "merge_word", lambda word, _: merged_words.append(word) or [1]
    )
    blocks = [np.array(words, object) for words in ([b"a", b"b"], [b"b", b"c"], [b"a"])]
    batches = (
        batch
        for words in blocks
        for batch in byte_bpe._words_by_bucket(b"id", words, 1)
    )
    assert len(list(byte_bpe._encode_buckets(batches, ranks))) == 3
    assert sorted(merged_words) == [b"a", b"b", b"c"]


def test_empty_corpus_produces_no_ids_or_shards(spark, corpus, ranks, output):
    assert_rows_equal(byte_bpe.encode_documents(corpus([]), ranks), [])
    assert_rows_equal(
        write_token_files(
            corpus([]), output, resolve_vocabulary_path("word_bpe_49k.json"), 2
        ),
        [],
    )
    assert_rows_equal(read_token_files(spark, output), [])


@pytest.mark.parametrize(("end_id", "id_bytes"), [(2, 2), (70_000, 4)])
def test_token_files_contain_all_ids_ordered_by_doc_id(
    spark, corpus, output, end_id, id_bytes
):
    rows = EDGE_CASE_ROWS + [
        (100 - i, generate_text(150_000, seed=3)) for i in range(6)
    ]
    path = resolve_vocabulary_path("word_bpe_49k.json")
    tokenizer = reference_tokenizer("word_bpe_49k.json")
    manifest_df = write_token_files(
        corpus(rows), output, path, end_id, shard_tokens=1000
    )
    actual = collect_rows(read_token_files(spark, output).orderBy("position"))

    ids = {
        t: (*tokenizer.encode(t or "").ids, end_id) for t in {text for _, text in rows}
    }
    assert_rows_equal(
        [(r[0], tuple(ids_of(r[4]))) for r in actual], [(i, ids[t]) for i, t in rows]
    )
    doc_ids, positions, offsets, sizes, packed_ids = map(list, zip(*actual))
    assert doc_ids == [None, None, *sorted(doc_ids[2:])] and positions == list(
        range(len(rows))
    )
    assert offsets == (np.cumsum(sizes) - sizes).tolist()

    shards = manifest_df.orderBy("first_token").collect()
    assert len(shards) > 1 and {shard.id_bytes for shard in shards} == {id_bytes}
    shard_arrays = [
        np.memmap(f"{output}/{shard.name}.bin", f"<u{id_bytes}", "r")
        for shard in shards
    ]
    assert np.concatenate(shard_arrays).tolist() == ids_of(b"".join(packed_ids))
    assert load_shard(output, shards[0].name, id_bytes)[1][-1] == len(shard_arrays[0])
    with pytest.raises(FileExistsError):
        write_token_files(corpus(rows), output, path, end_id)


def test_files_from_failed_attempts_are_ignored(spark, corpus, tmp_path):
    (tmp_path / "tokens-000000-0000-000000000000.bin").write_bytes(b"cut short")
    write_token_files(
        corpus([(1, "")]),
        str(tmp_path),
        resolve_vocabulary_path("word_bpe_49k.json"),
        2,
    )
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), [(1, 0, 0, 1, b"\x02\0\0\0")]
    )
