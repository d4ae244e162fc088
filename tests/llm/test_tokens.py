"""Test encoding parity with the tokenizer libraries, round-trip decoding and sequence packing invariants."""

import hashlib
import json
import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomtide.llm import queries
from roomtide.llm.tokens.bpe import decode_ids, encode_texts, read_ranks
from roomtide.llm.tokens.packing import (
    assemble_sequences,
    pack_chunks,
    plan_patterns,
    compute_salt_counts,
)
from roomtide.llm.tokens.pieces import cut_into_pieces, derive_equivalent_ranks
from roomtide.llm.tokens.transducer import Transducer
from roomtide.llm.tokens.utf8 import IncrementalUtf8Decoder
from roomtide.llm.tokens.words import SPLIT_PATTERN, resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    random_text,
    read_documents,
    collect_sorted_tuples,
)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_chunks(rows, vocabulary_name, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(vocabulary_name)))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, pack_token_ids(
                ids[start:end]
            )


def reference_best_two_fit(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        while len(current_bin) > 1:
            available_capacity = capacity - sum(current_bin[:-1])
            pairs = [
                pair
                for pair in combinations(remaining, 2)
                if current_bin[-1] < sum(pair) <= available_capacity
            ]
            if not pairs:
                break
            pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (
                    Counter(remaining) - Counter(pair) + Counter(current_bin[-1:])
                ).elements(),
                reverse=True,
            )
            current_bin = sorted([*current_bin[:-1], *pair], reverse=True)
        bins.append(current_bin)
    return bins


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and total <= capacity
    return sequences


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def odd_documents():
    rng = random.Random(0)
    symbols = [*"   \n\t\r'sdtl1.é漢😀\xa0\x85\x1c 　 ​€«", "ll", "the", "ing"]
    fuzz_texts = ["".join(rng.choices(symbols, k=40)) for _ in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "a" * 20_000,
        " " * 3000 + "x",
        random_text(1, 30_000),
    ]
    return [*enumerate(texts), (5, "twice"), (5, "twice"), (None, "no id")]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_encoding_matches_tiktoken_and_round_trips(
    spark, odd_documents, name
):
    ranks = read_ranks(resolve_vocabulary_path(name))
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    result_df = decode_ids(
        encode_texts(make_documents_df(spark, odd_documents), ranks), ranks
    )
    expected = [
        (doc_id, pack_token_ids(encode(text or "")), text or "")
        for doc_id, text in odd_documents
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "ids", "text") == sort_rows(
        expected
    )


def test_pretokenization_matches_libraries_across_unicode_versions(spark, ranks):
    # Whether "'s" encodes as one token reveals if the preceding character is classed as a letter, number or whitespace.
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 61),
        *range(0xE000, 0x40000, 13),
        *range(0x11DE0, 0x11DEA),
    ]
    rows = [
        (
            start,
            " ".join(
                f"{chr(code_point)}'s"
                for code_point in code_points[start : start + 500]
            ),
        )
        for start in range(0, len(code_points), 500)
    ]
    docs = make_documents_df(spark, rows)
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    assert dict(encode_texts(docs, ranks).collect()) == {
        doc_id: pack_token_ids(encode(text)) for doc_id, text in rows
    }
    chunks_df = cut_into_pieces(
        docs, resolve_vocabulary_path("byte_bpe_50k.json"), 1024, 2
    )
    assert set(map(tuple, chunks_df.collect())) == set(
        reference_chunks(rows, "byte_bpe_50k.json", 1024)
    )


@pytest.mark.parametrize("max_moves", [50, 10**6])
def test_transducer_has_bounded_lookahead_and_handles_cache_eviction(ranks, max_moves):
    word = random_text(2, 4000).replace(" ", "")
    transducer = Transducer(ranks, max_moves)
    assert transducer.encode(word.encode()) == pack_token_ids(
        make_tiktoken_encoding(ranks).encode_ordinary(word)
    )
    assert transducer.lookahead < 30


@pytest.mark.parametrize("max_moves", [50, 10**6])
def test_batch_encoding_matches_tiktoken(ranks, max_moves):
    transducer = Transducer(ranks, max_moves)
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    for seed in (3, 3, 4):
        words = [
            "",
            "the",
            "é" * 16,
            "é" * 17,
            *random_text(seed, 10_000).split(),
            "ab" * 100,
        ]
        encoded = transducer.encode_all([word.encode() for word in words])
        assert list(encoded) == [pack_token_ids(encode(word)) for word in words]
    assert not list(transducer.encode_all([]))


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x9f\xa0\xbf\xc1\xc3\xe0\xe2\xed\xf0\xf4\xff")
        ).map(bytes)
    )
)
def test_incremental_utf8_decoding_matches_bytes_decode(byte_chunks):
    decoder = IncrementalUtf8Decoder()
    assert "".join(map(decoder.feed, byte_chunks)) + decoder.finish() == b"".join(
        byte_chunks
    ).decode(errors="replace")


def test_decoder_emits_characters_as_soon_as_they_are_complete():
    decoder = IncrementalUtf8Decoder()
    assert [decoder.feed(bytes([byte])) for byte in "aé😀".encode()] == [
        "a",
        "",
        "é",
        "",
        "",
        "",
        "😀",
    ]


def test_decode_handles_unknown_ids_and_empty_input(spark, ranks):
    rows = [(1, None), (2, pack_token_ids([ranks[b"a"], 2**32 - 1, ranks[b"\xc3"]]))]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids binary"), ranks
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == [(1, ""), (2, "a��")]
    assert (
        decode_ids(encode_texts(make_documents_df(spark, []), ranks), ranks).count()
        == 0
    )


def test_round_trip_query_hashes_ids_and_text(spark, tiny_tables, ranks):
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    expected = []
    for doc_id, text in read_documents(tiny_tables):
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(encode(text)), text.encode())
        )
        expected.append((doc_id, len(encode(text)), *digests))
    assert collect_sorted_tuples(
        queries.bpe_round_trip(spark, tiny_tables), "*"
    ) == sort_rows(expected)


def test_encoding_of_long_repeated_character_runs_matches_tokenizer(spark, tmp_path):
    rows = list(
        enumerate(["\n" * 2_000_000 + "x", "a b" + " " * 2_000_000, "a" * 2_000_000])
    )
    make_documents_df(spark, rows).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed_df = queries.sequence_packing(spark, str(tmp_path))
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(rows, "byte_bpe_50k.json", 1024)
    ]
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)


@given(st.lists(st.integers(1, 20), max_size=25))
def test_packing_patterns_match_best_two_fit_reference(lengths):
    bins = [
        pattern
        for pattern, repeats in plan_patterns(Counter(lengths), 20)
        for _ in range(repeats)
    ]
    assert bins == reference_best_two_fit(lengths, 20)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert list(plan_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


def test_plan_patterns_scales_to_billions_of_chunks_and_rejects_oversized_chunks():
    assert list(plan_patterns({6: 10**9, 4: 3 * 10**9}, 10)) == [
        ([6, 4], 10**9),
        ([4, 4], 10**9),
    ]
    with pytest.raises(ValueError):
        list(plan_patterns({11: 1}, 10))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_documents_are_chunked_packed_and_assembled(
    spark, odd_documents, name
):
    chunks_df = cut_into_pieces(
        make_documents_df(spark, odd_documents), resolve_vocabulary_path(name), 64, 2
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr(
            "*", "'x' AS rank", "'y' AS salt", "'z' AS row", "'old' AS offset"
        ),
        64,
    )
    assert collect_sorted_tuples(packed_df, *chunks_df.columns) == sort_rows(
        reference_chunks(odd_documents, name, 64)
    )
    sequences = assert_gapless(packed_df.collect(), 64)
    expected = [
        (sequence_id, b"".join(chunk.ids for chunk in chunks))
        for sequence_id, chunks in sequences.items()
    ]
    assert collect_sorted_tuples(
        assemble_sequences(packed_df), "sequence_id", "ids"
    ) == sort_rows(expected)


def test_ranks_are_derived_only_when_token_ids_follow_merge_order(ranks):
    tokenizer_config = json.loads(
        resolve_vocabulary_path("byte_bpe_50k.json").read_text("utf-8")
    )
    assert derive_equivalent_ranks(json.dumps(tokenizer_config)) == ranks
    tokenizer_config["model"]["merges"].reverse()
    assert derive_equivalent_ranks(json.dumps(tokenizer_config)) is None


def test_packing_query_sequence_count_is_near_lower_bound(spark, small_tables):
    rows = queries.sequence_packing(spark, small_tables).collect()
    expected_chunks = reference_chunks(
        read_documents(small_tables), "byte_bpe_50k.json", 1024
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks
    )
    assert len(assert_gapless(rows, 1024)) <= 1.02 * math.ceil(
        sum(row.length for row in rows) / 1024
    )


def test_empty_corpus_produces_no_sequences(spark):
    assert (
        pack_chunks(
            queries.build_training_pieces(make_documents_df(spark, [])), 1024
        ).count()
        == 0
    )


def test_salt_count_per_length_scales_with_row_or_token_share():
    assert compute_salt_counts({1: 899, 7: 1, 1000: 100}, groups=100) == {
        1: 90,
        7: 1,
        1000: 100,
    }


def test_skewed_chunk_lengths_are_balanced_across_partitions(spark):
    chunks_df = spark.range(80_000).selectExpr(
        "sha2(string(id), 256) AS name", "if(id % 10 = 0, 5, 10) AS length"
    )
    packed = (
        pack_chunks(chunks_df, 10)
        .selectExpr("spark_partition_id() AS task", "sequence_id", "name")
        .toArrow()
    )
    partition_sizes = np.bincount(packed["task"].to_numpy())
    assert (
        len(partition_sizes) >= 6
        and partition_sizes.max() < 1.5 * partition_sizes.mean()
    )
    assert (len(packed["name"].unique()), len(packed["sequence_id"].unique())) == (
        80_000,
        76_000,
    )
