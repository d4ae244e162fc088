"""Test the quality classifier on held-out labels and the language model against exact counts."""

import math
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.errors import InputError
from roomtide.llm import queries
from roomtide.llm.scoring import language_model, word_vectors
from roomtide.llm.scoring.bloom import build_filter, probe_levels
from roomtide.llm.scoring.language_model import select_smoothing, fit_language_model
from roomtide.llm.scoring.network import fit_temperature, fit_mlp
from roomtide.llm.scoring.quality import fit_quality_model
from roomtide.llm.scoring.tallies import pack_counts, unpack_counts
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_documents,
    add_clashing_columns,
    split_words,
)


def reference_unigram_scores(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        yield {
            "doc_id": doc_id,
            "n_tokens": len(token_counts),
            "n_known": sum(map(bool, token_counts)),
            "base_score": score,
        }


def random_markov_text(seed, num_words):
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    word_id = seed % 200
    words = []
    for _ in range(num_words):
        word_id = (7 * word_id + rng.choice((1, 2))) % 200
        words.append(f"W{word_id}")
    return " ".join(words)


def test_quality_model_is_accurate_and_calibrated_on_held_out_labels(
    spark, small_tables
):
    scores = queries.quality_scores(spark, small_tables).toPandas()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores.itertuples()
    )
    assert (scores.predicted == (scores.score >= 0.7)).all()
    held_out = scores[scores.held_out].merge(
        queries.read_table(spark, small_tables, "labels").toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
    assert held_out.score.mean() == pytest.approx(held_out.quality.mean(), abs=0.04)


def test_quality_model_handles_edge_case_rows_and_labels(spark):
    def make_text(n):
        return (
            random_markov_text(n, 60)
            if n % 3
            else f"BUY!! {random_text(n, 1)} $$$ " * 20
        )

    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (None, make_text(1)),
        (7, make_text(7)),
        (600, random_markov_text(1, 200_000)),
        (601, make_text(300)),
    ]
    docs = make_documents_df(
        spark, [(n, make_text(n)) for n in range(150)] + edge_case_rows
    )
    label_rows = [(n, int(n % 3 > 0)) for n in range(120)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (4, 7),
        (9999, 0),
    ]
    labels_df = add_clashing_columns(
        spark.createDataFrame(label_rows, "doc_id long, quality int")
    )
    model = fit_quality_model(docs, labels_df, max_training_rows=100)
    scores = dict(docs.select("doc_id", model.score()).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert all((scores[n] >= 0.7) == (n % 3 > 0) for n in range(150))
    assert (
        scores[500] == scores[501] and scores[None] == scores[1] and scores[601] < 0.3
    )
    assert model.accepted(docs).dtypes == docs.dtypes


def test_quality_score_defaults_to_half_without_training_data(spark):
    model = fit_quality_model(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, quality int"),
    )
    assert (
        make_documents_df(spark, [(1, "a b")]).select(model.score()).first()[0] == 0.5
    )
    assert model.accepted(make_documents_df(spark, [])).count() == 0
    with pytest.raises(InputError, match="usable quality label"):
        model.accepted(make_documents_df(spark, [(1, "a b")]))


def test_word_vectors_and_pooling_match_reference(spark):
    def hash_tokens(text):
        words = re.findall(
            rb"[A-Za-z0-9\x80-\xff]+|\n+|[^A-Za-z0-9\x80-\xff\s]+",
            (text or "").encode(),
        )
        bucket_by_word = {
            word: word_vectors._hash_to_buckets(pa.array([word]))[0].item()
            for word in set(words)
        }
        return [bucket_by_word[word] for word in words]

    def normalise(vector):
        return vector / np.linalg.norm(vector)

    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{random_markov_text(n, 30)}, so.\n" for n in range(20)),
        random_markov_text(1, 40_000),
    ]
    index_vectors = np.zeros((word_vectors.HASH_BUCKETS, 64))
    for positions, signs in zip(*word_vectors._build_sparse_index_vectors()):
        index_vectors[range(len(index_vectors)), positions] = signs
    contexts = defaultdict(int)
    for left, right in (pair for text in texts for pair in pairwise(hash_tokens(text))):
        contexts[left] += index_vectors[right]
        contexts[right] += index_vectors[left][::-1]
    mean_context = np.mean(list(map(normalise, contexts.values())), axis=0)
    expected = index_vectors / 2
    for bucket, context in contexts.items():
        expected[bucket] = normalise(
            normalise(normalise(context) - mean_context) + expected[bucket]
        )
    vectors = word_vectors.learn_word_vectors(
        make_documents_df(spark, list(enumerate(texts)))
    )
    np.testing.assert_allclose(vectors, expected, atol=1e-5)

    for text, features in zip(
        texts, word_vectors.pool_word_vectors(pa.array(texts), vectors)
    ):
        embeddings, expected_features = expected[hash_tokens(text)], 0
        if len(embeddings):
            similarity_sum = sum(a @ b for a, b in pairwise(embeddings))
            num_distinct = len(set(hash_tokens(text)))
            expected_features = [
                *embeddings.mean(0),
                *embeddings.std(0),
                np.linalg.norm(embeddings.mean(0)),
                similarity_sum / len(embeddings),
                num_distinct / len(embeddings),
            ]
        np.testing.assert_allclose(features, expected_features, atol=1e-3)


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_mlp(points[:1000], labels[:1000])
    assert ((network.probabilities(points[1000:]) > 0.5) == labels[1000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = np.arange(40_000, dtype=np.uint32)
    counts = np.random.default_rng(0).zipf(1.6, 20_000)
    bloom_filter = build_filter(keys[:20_000], counts)
    levels = probe_levels(
        bloom_filter,
        keys,
        np.zeros(len(keys), int),
        np.full(len(keys), len(bloom_filter)),
    )
    level_errors = levels - np.array(
        [int(count).bit_length() for count in counts] + [0] * 20_000
    )
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02


@pytest.mark.parametrize("key_type", ["u4", "u8"])
@settings(deadline=None)
@given(st.data())
def test_packed_counts_round_trip(key_type, data):
    entry_strategy = st.tuples(
        st.integers(0, 3),
        st.integers(0, np.iinfo(key_type).max),
        st.integers(1, 2**32 - 1),
    )
    entries = sorted(data.draw(st.lists(entry_strategy)))
    partition_ids, keys, counts = np.array(entries, "u8").reshape(-1, 3).T
    packed = pack_counts(partition_ids, keys.astype(key_type), counts, "tally")
    unpacked = [
        (partition_id, *pair)
        for row_index, partition_id in enumerate(packed["part"].to_pylist())
        for pair in zip(
            *unpack_counts(packed["tally"][row_index : row_index + 1], key_type)
        )
    ]
    assert unpacked == entries


def test_packed_counts_are_smaller_than_raw_keys():
    keys = np.sort(np.random.default_rng(0).integers(2**32, size=10_000, dtype="u4"))
    assert (
        pack_counts(
            np.zeros(len(keys), int), keys, np.ones(len(keys), int), "tally"
        ).nbytes
        < 0.7 * keys.nbytes
    )


def test_language_model_query_has_exact_base_scores(spark, tiny_tables):
    rows = read_documents(tiny_tables)
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    train_stats = {
        "train_tokens": sum(len(split_words(text)) + 1 for text in train_texts)
    }
    expected = [
        row | train_stats | {"held_out": row["doc_id"] in held_out_ids}
        for row in reference_unigram_scores(train_texts, rows)
    ]
    assert_same_rows(
        queries.language_model_scores(spark, tiny_tables).drop("score"), expected
    )


@pytest.mark.parametrize("order", [1, 3])
def test_broadcast_and_shuffle_scoring_match_on_edge_cases(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "_FETCH_BYTES", 1000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_markov_text(n, 50) for n in range(60)),
        "the " * 300_000,
        "long" * 100_000,
    ]
    rows = [
        *enumerate(texts),
        (3, "again"),
        (3, "again"),
        (None, random_markov_text(99, 20)),
    ]
    docs = make_documents_df(spark, rows)
    model = fit_language_model(make_documents_df(spark, rows[::2]), order)
    broadcast_scores_df = model.score(docs)
    assert_same_rows(model.score(docs, max_broadcast_bytes=0), broadcast_scores_df)
    assert_same_rows(
        broadcast_scores_df.drop("score"),
        list(reference_unigram_scores([text for _, text in rows[::2]], rows)),
    )
    assert all(-math.inf < row.score < 0 for row in broadcast_scores_df.collect())


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_quantised_count_reference_and_rank_fluent_text_higher(
    spark, order
):
    train_texts = [random_markov_text(n, 300) for n in range(400)]
    fluent_text = random_markov_text(1000, 300)
    rows = [
        (0, fluent_text),
        (1, " ".join(random.Random(0).sample(fluent_text.split(), 300))),
    ]

    def extract_ngrams(text):
        tokens = (None, *split_words(text), None)
        return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]

    exact_counts = Counter(
        ngram[start:]
        for text in train_texts
        for ngram in extract_ngrams(text)
        for start in range(len(ngram))
    )
    quantised_counts = Counter(
        {
            key: 0.75 * 2 ** count.bit_length() - 0.5
            for key, count in exact_counts.items()
        }
    )
    model = fit_language_model(
        make_documents_df(spark, list(enumerate(train_texts))), order
    )

    def estimate_count(ngram):
        return (
            min(
                quantised_counts[ngram],
                estimate_count(ngram[1:]),
                estimate_count(ngram[:-1]),
            )
            if len(ngram) > 1
            else quantised_counts[ngram]
        )

    def estimate_probability(ngram):
        if len(ngram) == 1:
            return (quantised_counts[ngram] + 1) / (400 * 301 + 201 + 1)
        prior_weight = 2 * math.sqrt(estimate_count(ngram[:-1]) + 1)
        return (
            estimate_count(ngram) + prior_weight * estimate_probability(ngram[1:])
        ) / (estimate_count(ngram[:-1]) + prior_weight)

    fluent_row, shuffled_row = (
        model.score(make_documents_df(spark, rows), smoothing=2)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        sum(math.log10(estimate_probability(ngram)) for ngram in extract_ngrams(text))
        for _, text in rows
    ]
    assert [fluent_row.score, shuffled_row.score] == pytest.approx(expected, rel=0.03)
    assert shuffled_row.score < shuffled_row.base_score < fluent_row.score / 3


@pytest.mark.parametrize("max_broadcast_bytes", [0, language_model.MAX_BROADCAST_BYTES])
def test_word_counts_are_exact_around_uint8_limit(spark, max_broadcast_bytes):
    counts = [1, 254, 255, 256, 257, 510, 70_000]
    train_texts = [f"w{count} " * count for count in counts]
    rows = [(count, f"w{count}") for count in [0, *counts]]
    model = fit_language_model(make_documents_df(spark, list(enumerate(train_texts))))
    scores_df = model.score(
        make_documents_df(spark, rows), max_broadcast_bytes=max_broadcast_bytes
    )
    assert_same_rows(
        scores_df.drop("score"), list(reference_unigram_scores(train_texts, rows))
    )


def test_selects_less_smoothing_for_predictable_text_than_random_text(spark):
    fluent_rows = [(n, random_markov_text(n, 100)) for n in range(100)]
    random_rows = [
        (
            n,
            " ".join(
                f"W{word_id}" for word_id in random.Random(n).choices(range(200), k=100)
            ),
        )
        for n in range(100)
    ]
    assert [
        select_smoothing(make_documents_df(spark, rows), (1, 100))
        for rows in (fluent_rows, random_rows)
    ] == [1, 100]


def test_language_model_fitted_on_empty_corpus_scores_zero(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert tuple(model.score(make_documents_df(spark, [(1, "a b")])).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
    assert model.score(make_documents_df(spark, [])).count() == 0


def test_fit_language_model_cleans_up_count_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    docs = make_documents_df(
        spark, [(seed, random_text(seed, 2000)) for seed in range(20)]
    )
    existing_files = list_shuffle_files()
    model = fit_language_model(docs)
    # Spark removes shuffle files in the background.
    time.sleep(2)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - existing_files)
        < model.filter_bytes / 10
    )
    assert model.score(docs).where("n_known = 2001").count() == 20
