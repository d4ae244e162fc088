"""Test spelling variant grouping against brute-force pairwise edit distances."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm.common.groups import rebatch_by_group
from roomtide.llm.lexicon import spelling
from roomtide.llm.lexicon.edit_scan import SortedLists
from roomtide.llm.lexicon.spelling import count_words, group_spelling_variants
from roomtide.session import IterationStateStore
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    collect_sorted_tuples,
    add_clashing_columns,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def reference_variants(counts):
    neighbours = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) <= 1 and edit_distance(a, b) == 1:
            neighbours[a].append(b)
            neighbours[b].append(a)
    top_neighbours = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sort_rows(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    )


def make_vocabulary_df(spark, rows):
    return add_clashing_columns(
        spark.createDataFrame(list(rows), "word string, n long")
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sets(st.text("abé\0😀", max_size=5), min_size=1, max_size=25),
        min_size=1,
        max_size=3,
    )
)
def test_scan_finds_exactly_the_pairs_at_edit_distance_one_within_each_list(word_lists):
    entries = [
        (list_id, word)
        for list_id, words in enumerate(word_lists)
        for word in sorted(words)
    ]
    is_list_start = np.diff([list_id for list_id, _ in entries], prepend=-1) > 0
    actual = [
        pair
        for step in SortedLists(
            [word for _, word in entries], is_list_start
        ).neighbours()
        for pair in zip(*step)
    ]
    pairs = combinations(enumerate(entries), 2)
    assert sorted(actual) == [
        (i, j)
        for (i, a), (j, b) in pairs
        if a[0] == b[0] and edit_distance(a[1], b[1]) == 1
    ]


def test_scan_steps_are_bounded_by_word_length_and_alphabet_size():
    words = sorted(map("".join, product("abcd", repeat=7)))
    steps = list(SortedLists(words, np.arange(len(words)) == 0).neighbours())
    assert (
        sum(len(left_indices) for left_indices, _ in steps) == len(words) * 7 * 3 // 2
    )
    assert len(steps) <= (7 * 4) ** 2 < len(words) / 20


@pytest.mark.parametrize("list_letters", [100_000, 12])
def test_variant_groups_match_reference_regardless_of_list_size_limit(
    spark, list_letters
):
    rng = random.Random(0)
    words = {
        "".join(rng.choices("abé￿😀", [5, 4, 2, 1, 1], k=rng.randint(1, 7)))
        for _ in range(500)
    }
    words |= {
        "commonstem" + "".join(rng.choices("xyz", k=rng.randint(0, 4)))
        for _ in range(150)
    }
    counts = {word: rng.choice([3, 3, 5, 6, 12, 100]) for word in sorted(words)}
    counts |= {"q" * length: 2**length for length in range(3, 25)}
    variants_df = group_spelling_variants(
        make_vocabulary_df(spark, counts.items()), list_letters=list_letters
    )
    assert collect_sorted_tuples(
        variants_df, "word", "form", "root", "n", "n_near", "form_n"
    ) == reference_variants(counts)


def test_words_with_long_common_prefix_are_split_into_bounded_lists(spark):
    vocabulary_df = make_vocabulary_df(
        spark,
        [
            ("averylongcommonstem" + "".join(suffix), 3)
            for suffix in product("abcdef", repeat=4)
        ],
    )
    entries_df = spelling._build_bounded_lists(
        vocabulary_df, 300, IterationStateStore(spark, "lists")
    )
    assert (
        max(
            row["count"]
            for row in entries_df.groupBy("span", "head", "tail").count().collect()
        )
        <= 150
    )


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "ab" * 150_000
    rows = [
        (None, 5),
        ("", 5),
        ("house", None),
        ("mouse", 0),
        ("horse", 2),
        ("horse", 2),
        ("horses", 2),
    ]
    rows += [(long_word, 2**62), (long_word[:1000] + long_word[1001:], 2**61)]
    assert collect_sorted_tuples(
        group_spelling_variants(make_vocabulary_df(spark, rows)), "*"
    ) == sort_rows(
        [
            ("horse", None, "horse", 4, 1, None),
            ("horses", "horse", "horse", 2, 1, 4),
            (long_word, None, long_word, 2**62, 1, None),
            (
                long_word[:1000] + long_word[1001:],
                long_word,
                long_word,
                2**61,
                1,
                2**62,
            ),
        ]
    )


def test_count_words_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Éclair éclair ÉCLAIR four fiveŒsixty ab×cd",
        "z" * 2_000_000,
    ]
    counts = dict(
        count_words(
            make_documents_df(
                spark, [(None, text) for text in texts * 3] + [(1, "seldom")]
            )
        ).collect()
    )
    assert [
        counts[word] for word in ("Éclair", "éclair", "sixty", "ab×cd", "z" * 2_000_000)
    ] == [6, 3, 3, 3, 3]
    assert not {"four", "five", "seldom"} & set(counts)


def test_empty_corpus_has_no_variants(spark):
    assert (
        group_spelling_variants(count_words(make_documents_df(spark, []))).count() == 0
    )


def test_rebatch_splits_sorted_stream_only_at_group_boundaries():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 4]
    batch_keys = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(pa.table({"key": keys}).to_batches(2), ["key"], 3)
    ]
    assert batch_keys == [[1, 1, 1, 1, 1], [2], [3, 3, 3], [4]]
