"""Test suffix array and content-defined chunk deduplication against naive reference implementations."""

import hashlib
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm import queries
from roomtide.llm.common.parcels import route
from roomtide.llm.common.texts import Texts
from roomtide.llm.dedup.chunks import (
    GEAR_TABLE,
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_chunks,
)
from roomtide.llm.dedup.suffix_array import (
    DIFFERENCE_COVER,
    PERIOD,
    SuffixSorter,
    mark_duplicate_starts,
)
from roomtide.llm.dedup.suffixes import remove_repeated_strings
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    mutate,
    random_text,
    read_documents,
)

PASSAGE = random_text("passage", 55)
repetitive_bytes = st.lists(
    st.tuples(st.text("ab\0", max_size=9), st.integers(1, 40)).map(
        lambda pair: pair[0].encode() * pair[1]
    ),
    max_size=5,
).map(b"".join)


def find_marked_spans(mask, min_span=1):
    edges = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    return [(start, end) for start, end in edges if end - start >= min_span]


def reference_remove_repeats(rows, get_spans, min_span=1):
    """Remove previously seen byte spans in a single pass over the corpus."""
    seen, result = set(), []
    for doc_id, data in sorted(
        ((i, (text or "").encode()) for i, text in rows),
        key=lambda r: (r[0] or 0, r[1]),
    ):
        duplicate_mask = np.zeros(len(data), bool)
        for start, end in get_spans(data) if doc_id is not None else []:
            if data[start:end] in seen:
                duplicate_mask[start:end] = True
            seen.add(data[start:end])
        spans = find_marked_spans(duplicate_mask, min_span)
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        kept_bytes = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        result.append(
            (doc_id, len(data), len(data) - len(kept_bytes), spans, kept_bytes)
        )
    return sort_rows(result)


def sliding_windows(length):
    return lambda data: (
        (start, start + length) for start in range(len(data) - length + 1)
    )


def chunks(data, radius=16):
    """Return chunk spans split at local minima of the rolling hash, subdividing oversized chunks."""
    hashes = []
    rolling_hash = 0
    gear_table = GEAR_TABLE.tolist()
    for byte in data:
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**16
        hashes.append(rolling_hash)

    def find_char_start(offset):
        return find_char_start(offset - 1) if 0x80 <= data[offset] < 0xC0 else offset

    boundaries = {0, len(data)}
    for pos in range(radius + 16, len(data) - radius):
        if (
            min(hashes[pos - radius : pos])
            > hashes[pos]
            <= min(hashes[pos + 1 : pos + radius + 1])
        ):
            boundaries.add(find_char_start(pos))
    for start, end in list(pairwise(sorted(boundaries))):
        boundaries.update(map(find_char_start, range(start, end, 8 * radius)))
    return list(pairwise(sorted(boundaries)))


def collect_dedup_results(deduped_df):
    rows = deduped_df.collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, r.n_removed, list(map(tuple, r.removed)), r.kept_bytes)
        for r in rows
    )


@pytest.fixture(scope="module")
def corpus():
    base = random_text(1, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(n, n % 23)} {PASSAGE} {random_text(-n, n % 7)}"
            for n in range(100, 400)
        ),
        *(mutate(base, n, n % 5) for n in range(12)),
        base[:99],
        base[400:460],
        base[460:520],
        "ab" * 40_000,
        "é" * 300,
        random_text(2, 30_000) + PASSAGE + random_text(2, 900),
    ]
    random.Random(0).shuffle(texts)
    duplicate_text = random_text(3, 60)
    return [
        *enumerate(texts, -50),
        (2**62, duplicate_text),
        (2**62, duplicate_text),
        (2**62, base),
        (None, base),
        (None, None),
    ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=60, deadline=None)
@given(repetitive_bytes, st.integers(2, 300))
def test_buckets_are_bounded_and_form_the_suffix_array(text, bucket_size):
    buckets = list(SuffixSorter(text).buckets(np.arange(len(text)), bucket_size))
    assert all(len(bucket) <= bucket_size for bucket in buckets)
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(max_examples=40, deadline=None)
@given(repetitive_bytes, st.sampled_from([8, 70]))
def test_finds_duplicates_across_bucket_boundaries(text, length):
    starts = np.arange(max(0, len(text) - length + 1))
    expected = [
        start for start in starts if text.find(text[start : start + length]) < start
    ]
    assert (
        np.flatnonzero(
            mark_duplicate_starts(text, starts, length, bucket_size=16)
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(100, 1 << 22), (100, 20_000), (9, 1 << 22)]
)
def test_substring_dedup_matches_sliding_window_reference(
    spark, corpus, length, block_bytes
):
    deduped_df = remove_repeated_strings(
        make_documents_df(spark, corpus), length, block_bytes=block_bytes
    )
    assert collect_dedup_results(deduped_df) == reference_remove_repeats(
        corpus, sliding_windows(length)
    )


@given(st.integers(1, 300), st.integers(2, 20), st.integers(0, 2**64 - 1))
def test_hot_key_routes_to_one_partition_within_fan_in_limit(
    num_partitions, fan_in, key
):
    key_partitions = range(num_partitions)
    for hop in route(num_partitions, fan_in):
        key_partitions = Counter(
            hop.address(source, np.array([key], "u8")).item()
            for source in key_partitions
        )
        assert max(key_partitions.values()) <= fan_in and set(key_partitions) <= set(
            range(num_partitions)
        )
    assert len(key_partitions) == 1


@pytest.mark.parametrize(
    ("remove", "stretches", "min_span", "fan_in"),
    [
        (remove_repeated_strings, sliding_windows(100), 1, 3),
        (remove_repeated_chunks, chunks, 100, 2),
    ],
    ids=["strings", "chunks"],
)
def test_hierarchical_block_merge_matches_reference(
    spark, corpus, remove, stretches, min_span, fan_in
):
    deduped_df = remove(
        make_documents_df(spark, corpus), block_bytes=40_000, fan_in=fan_in
    )
    assert collect_dedup_results(deduped_df) == reference_remove_repeats(
        corpus, stretches, min_span
    )


def test_finds_duplicates_throughout_multi_megabyte_document(spark):
    noise = random.Random(1).randbytes(3_500_000).hex()
    rows = [(1, f"{noise}<{noise[1000:1200]}>"), (2, f"({noise[5_999_900:6_000_150]})")]
    spans = [
        row[3]
        for row in collect_dedup_results(
            remove_repeated_strings(make_documents_df(spark, rows))
        )
    ]
    assert spans == [[(7_000_001, 7_000_201)], [(1, 251)]]


def test_suffix_array_query_hashes_deduplicated_text(spark, tiny_tables):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in reference_remove_repeats(
            read_documents(tiny_tables), sliding_windows(100)
        )
    ]
    result_df = queries.suffix_array_dedup(spark, tiny_tables)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_gear_hashes_match_rolling_hash_reference():
    data = random_text(4, 50).encode()
    state = 0
    expected = []
    for byte in data:
        state = (2 * state + int(GEAR_TABLE[byte])) % 2**16
        expected.append(state)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = random_text(5, 2000)
    before = text.encode()
    after = f"xyz{text[:6000]}inserted{text[6000:]}".encode()
    old_chunks, new_chunks = (
        {data[start:end].decode() for start, end in chunks(data)}
        for data in (before, after)
    )
    assert len(old_chunks) > 300 and len(old_chunks - new_chunks) <= 5
    assert 25 < len(before) / len(old_chunks) < 42


@given(st.lists(st.text("aé漢 ", max_size=80) | st.just("漢" * 200), max_size=4))
def test_chunks_do_not_depend_on_neighbouring_texts(texts):
    batch = Texts(pa.array(texts, pa.string()))
    per_text_boundaries = {
        offset + end
        for text, offset in zip(texts, batch.offsets)
        for _, end in chunks(text.encode())
    }
    boundaries = find_chunk_boundaries(batch, 16)
    assert boundaries.tolist() == sorted(per_text_boundaries | {0})
    assert all(
        0 < len(chunk.decode()) <= 131
        for chunk in batch.slices(boundaries[:-1], boundaries[1:])
    )


def test_chunk_dedup_matches_reference(spark, corpus):
    assert collect_dedup_results(
        remove_repeated_chunks(make_documents_df(spark, corpus))
    ) == reference_remove_repeats(corpus, chunks, 100)


def test_chunk_dedup_detects_shifted_passages_without_false_positives(spark):
    rows = [
        (
            n,
            f"{random_text(n, 20 + n % 9)} {random_text(f'shared{n % 150}', 51)} {random_text(-n - 999, 30)}",
        )
        for n in range(300)
    ]
    modified_df = remove_repeated_chunks(make_documents_df(spark, rows)).filter(
        "n_removed > 0"
    )
    assert sorted(row.doc_id for row in modified_df.collect()) == list(range(150, 300))


@pytest.mark.parametrize("remove", [remove_repeated_strings, remove_repeated_chunks])
def test_dedup_preserves_columns_and_returns_valid_utf8(spark, remove):
    docs = make_documents_df(
        spark, [(1, f"é{PASSAGE}é"), (2, f"©{PASSAGE}è end"), (3, None)]
    )
    docs = docs.withColumnsRenamed({"doc_id": "number", "text": "body"}).selectExpr(
        "*", "1.5D AS text"
    )
    result_df = remove(docs, id_column="number", text_column="body").select(
        "document.*"
    )
    first, second, third = result_df.orderBy("number").collect()
    assert result_df.dtypes == docs.dtypes
    assert [second[name] for name in CLASHING_COLUMNS] == CLASHING_COLUMNS
    assert (first.body, third.body) == (f"é{PASSAGE}é", None)
    assert (
        second.body.endswith(" end")
        and len(second.body) < 200
        and "�" not in second.body
    )
    assert remove(make_documents_df(spark, [])).count() == 0


@given(
    st.lists(
        st.sampled_from(["a" * 150, "é" * 90, "😀", PASSAGE, PASSAGE[:40], " "]),
        min_size=1,
    ).map("".join)
)
def test_chunk_boundaries_match_reference(text):
    assert list(
        pairwise(find_chunk_boundaries(Texts(pa.array([text])), 16).tolist())
    ) == chunks(text.encode())


def test_chunk_query_hashes_deduplicated_text(spark, tiny_tables):
    reference_rows = reference_remove_repeats(read_documents(tiny_tables), chunks, 100)
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in reference_rows
    ]
    assert sort_rows(
        map(tuple, queries.chunk_dedup(spark, tiny_tables).collect())
    ) == sort_rows(expected)
