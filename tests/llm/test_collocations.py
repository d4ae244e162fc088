"""Tests for collocation mining against an in-memory reference that counts every n-gram."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomtide.llm import queries, sql
from roomtide.llm.lexicon import stripes
from roomtide.llm.lexicon.collocations import dice_millionths, mine_collocations
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    sort_rows,
    collect_sorted_tuples,
    add_clashing_columns,
)


def reference_collocations(rows, min_count, per_language):
    def ngrams(words, sizes):
        return [
            words[start : start + size]
            for size in sizes
            for start in range(len(words) - size + 1)
        ]

    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            counts_by_lang["und" if lang is None else lang].update(
                ngrams(tuple(re.findall(r"[^ \t]+", segment)), range(1, 5))
            )
    for lang, freq in counts_by_lang.items():
        total_words = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        subsumed = {
            part
            for c in candidates
            for part in ngrams(c, range(2, len(c)))
            if 100 * freq[c] >= 80 * freq[part]
        }
        scored = []
        for c in candidates - subsumed:
            score, k = min(
                (2_000_000 * freq[c] // (freq[c[:k]] + freq[c[k:]]), k)
                for k in range(1, len(c))
            )
            scored.append(
                (" ".join(c), freq[c], freq[c[:k]], freq[c[k:]], total_words, score)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[:per_language], 1)
        )


def make_corpus_df(spark, rows):
    return add_clashing_columns(spark.createDataFrame(rows, "lang string, text string"))


def random_punctuated_text(seed):
    rng = random.Random(seed)
    vocab = [
        "the",
        "The",
        "of",
        "É",
        "é",
        "new york",
        "a b c d e",
        "😀",
        "￿",
        "x\0y",
        "no\xa0break",
        "(so)",
    ]
    vocab += [f"w{number}" for number in range(40)]
    sampled_words = rng.choices(
        vocab, [1 / rank for rank in range(1, len(vocab) + 1)], k=rng.randint(0, 200)
    )
    return "".join(
        word + rng.choice([" "] * 20 + ["\t", "  ", ". ", ",", "\n", "\v", " ?! "])
        for word in sampled_words
    )


@pytest.mark.parametrize(
    ("min_count", "per_language", "filter_cells"), [(4, 2000, 1 << 22), (1, 7, 1)]
)
def test_collocations_match_reference_even_with_saturated_filter(
    spark, monkeypatch, min_count, per_language, filter_cells
):
    monkeypatch.setattr(stripes, "MAX_FILTER_CELLS", filter_cells)
    rows = [
        (["en", "en", "en", "", None, "und"][seed % 6], random_punctuated_text(seed))
        for seed in range(240)
    ]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS * 5] + [
        ("mute", None),
        ("long", "ha " * 300_000 + "x" * 5_000_000),
    ]
    result_df = mine_collocations(
        make_corpus_df(spark, rows), min_count, per_language=per_language
    )
    assert collect_sorted_tuples(result_df, "*") == sort_rows(
        reference_collocations(rows, min_count, per_language)
    )


def test_phrase_is_subsumed_at_exactly_80_percent_and_only_by_longer_candidate(spark):
    texts = ["a b c"] * 8 + ["a b"] * 2 + ["b c"] * 3 + ["x y z"] * 7 + ["x y"]
    result_df = mine_collocations(
        make_corpus_df(spark, [("en", text) for text in texts]), min_count=8
    )
    assert collect_sorted_tuples(result_df, "phrase", "a") == [
        ("a b c", 8),
        ("b c", 11),
        ("x y", 8),
    ]


def test_skewed_prefix_is_sharded_and_totals_are_preserved(spark):
    texts_df = spark.range(6000).selectExpr(
        "binary('en') AS lang", "binary(concat('the w', id % 2000, '. the')) AS text"
    )
    shards = (
        stripes.count_stripes(texts_df, 2, 3).filter("string(prefix) = 'the'").collect()
    )
    assert (
        sum(row.total for row in shards) == 12_000
        and max(len(row.next) for row in shards) < 100
    )
    assert sorted(entry["count"] for row in shards for entry in row.next) == [3] * 2000


def test_merge_stripes_sums_word_counts_across_batches():
    def make_stripe(prefix, total, **counts):
        packed = {"words": "".join(f"{word} " for word in counts).encode()}
        packed["counts"] = np.array(list(counts.values()), np.int64).tobytes()
        return {"lang": b"en", "prefix": prefix, "shard": 0, "total": total} | packed

    rows = [
        make_stripe(b"a", 3, x=1, y=1),
        make_stripe(b"a", 1),
        make_stripe(b"a", 2**40, z=1, x=2**39),
        make_stripe(b"b", 2),
    ]
    merged = pa.Table.from_batches(
        list(stripes.merge_stripes(pa.Table.from_pylist(rows).to_batches(1), 2))
    )
    assert merged.drop_columns("lang").to_pylist() == [
        {
            "prefix": b"a",
            "total": 2**40 + 4,
            "next": [{"word": b"x", "count": 2**39 + 1}],
        },
        {"prefix": b"b", "total": 2, "next": []},
    ]


def test_dice_score_is_exact_beyond_64_bits(spark):
    phrase_count = 2**62 - 1
    left_count = 2**63 - 1
    right_count = 2**63 - 1
    (score,) = (
        spark.range(1)
        .select(
            dice_millionths(F.lit(phrase_count), F.lit(left_count), F.lit(right_count))
        )
        .first()
    )
    assert score == 2_000_000 * phrase_count // (left_count + right_count) == 499_999


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", "too few words")]], ids=["empty", "rare"]
)
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    result_df = mine_collocations(make_corpus_df(spark, rows))
    assert (result_df.columns, result_df.count()) == (
        ["lang", "rank", "phrase", "a", "l", "r", "n", "score"],
        0,
    )


def test_query_matches_reference_sql(spark, small_tables):
    assert_same_rows(
        queries.phrase_collocations(spark, small_tables),
        run_sql(sql.PHRASE_COLLOCATIONS, small_tables),
    )
