"""Group the spelling variants in a vocabulary under their canonical form.

Two words at edit distance 1 are identical outside the half in which they first differ. Each word is therefore
split into a ``head``, a ``core`` and a ``tail`` in four ways: around either half, as the shorter or the longer
word of a pair. Words with the same blocking key of head, tail and ``span`` (the shorter word's core length) form
a list, which Spark sorts and :mod:`roomtide.llm.lexicon.edit_scan` scans. A list too large for one task is split
again in the same way. Each pair is counted in exactly one list, so tasks return partial aggregates and pairs
are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roomtide.llm.common.frames import Batches, map_batches
from roomtide.llm.common.groups import group_heads, rebatch_by_group
from roomtide.llm.lexicon.edit_scan import SortedLists
from roomtide.operators.joins import shuffle_join
from roomtide.session import IterationStateStore, partitions_for_cores

# ASCII letters, plus the Latin-1 range that contains the accented letters.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

_LIST_KEY = ["span", "head", "tail"]
_WORDS_PER_TASK = 1_000_000


def count_words(
    docs: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    letters: str = LATIN_LETTERS,
    text_column: str = "text",
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n`` over the full texts.

    A word is a maximal run of the character class ``letters``, of any length, with A-Z lowercased. Null or
    empty text has no words, duplicate rows are all counted, and no other columns are read.
    """
    tokens = F.regexp_extract_all(
        text_column, F.lit(f"{letters}{{{max(min_length, 1)},}}"), 0
    )
    return (
        docs.select(F.explode(tokens).alias("run"))
        .groupBy("run")
        .count()
        .groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word"))
        .agg(F.sum("count").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def _split_spans(entries_df: DataFrame) -> DataFrame:
    """Expand each entry into one row for an edit in the first half of its span and one for the second half."""
    first_half = "int(span DIV 2)"
    split_pos = "length(core) - span + int(span DIV 2)"
    left_entry = f"struct({first_half} AS span, head, left(core, {split_pos}) AS core, substr(core, {split_pos} + 1) || tail AS tail)"
    right_entry = (
        f"struct(span - {first_half} AS span, head || left(core, {first_half}) AS head, "
        f"substr(core, {first_half} + 1) AS core, tail)"
    )
    return entries_df.selectExpr(
        f"inline(if(span > 1, array({left_entry}, {right_entry}), array({right_entry})))",
        "n",
    )


def _build_bounded_lists(
    words_df: DataFrame, list_letters: int, state: IterationStateStore
) -> DataFrame:
    """Build list entries, splitting each list until it fits in ``list_letters`` or its cores are too short to split."""
    spans = "explode(array(length(word), length(word) - 1)) AS span"
    entries_df = _split_spans(
        words_df.selectExpr(spans, "'' AS head", "word AS core", "'' AS tail", "n")
    )
    bounded_dfs = []
    while True:
        sizes_df = entries_df.groupBy(_LIST_KEY).agg(
            F.count("*").alias("words"), F.sum(F.length("core")).alias("letters")
        )
        oversized_df = sizes_df.filter(
            f"span > 1 AND words > 1 AND letters > {list_letters}"
        ).select(*_LIST_KEY, "words")
        oversized_df = state.store(oversized_df, f"crowded-{len(bounded_dfs)}")
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs, entries_df)
        flagged_df = state.store(
            shuffle_join(entries_df, oversized_df, _LIST_KEY, "left"),
            f"entries-{len(bounded_dfs)}",
        )
        bounded_dfs.append(flagged_df.filter("words IS NULL").drop("words"))
        entries_df = _split_spans(flagged_df.filter("words IS NOT NULL"))


def _count_neighbors(entries: pa.Table) -> pa.Table:
    """Return the neighbor count and most frequent neighbor of each entry that has neighbors in its list."""
    lists = SortedLists(entries["core"].to_pylist(), group_heads(entries, _LIST_KEY))
    words = pc.binary_join_element_wise(
        entries["head"], entries["core"], entries["tail"], ""
    )
    word_counts = pa.table({"word": words, "n": entries["n"]})
    by_frequency = pc.sort_indices(
        word_counts, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    rank = np.argsort(by_frequency)
    has_tail = pc.binary_length(entries["tail"]).to_numpy() > 0
    # Pairs of two longer words, and insertions right after the shorter core, are counted in other lists.
    is_shorter = lists.lengths == entries["span"].to_numpy()
    extensions_end = np.where(
        has_tail, lists.beyond[lists.starts[:-1] + lists.lengths - 1], 0
    )
    neighbor_counts = np.zeros(len(rank), np.int64)
    best_rank = np.full(len(rank), len(rank))
    for earlier, later in lists.neighbours():
        should_count = (is_shorter[earlier] | is_shorter[later]) & (
            later >= extensions_end[earlier]
        )
        pairs = np.stack([earlier, later])[:, should_count]
        np.add.at(neighbor_counts, pairs.ravel(), 1)
        np.minimum.at(best_rank, pairs.ravel(), rank[pairs[::-1].ravel()])
    matched = np.flatnonzero(neighbor_counts)
    top_neighbors = word_counts.take(by_frequency[best_rank[matched]])
    return pa.table(
        [words.take(matched), neighbor_counts[matched], *top_neighbors.columns],
        ["word", "n_near", "near", "near_n"],
    )


def _find_similar_words(entries_df: DataFrame, num_partitions: int) -> DataFrame:
    def scan_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for lists in rebatch_by_group(batches, _LIST_KEY):
            yield from _count_neighbors(lists).to_batches()

    sorted_df = entries_df.repartition(num_partitions, *_LIST_KEY).sortWithinPartitions(
        *_LIST_KEY, "core"
    )
    return (
        map_batches(
            sorted_df,
            scan_partition,
            "word string, n_near long, near string, near_n long",
        )
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.expr("min(struct(-near_n, near, near_n)) AS best"),
        )
        .select("word", "n_near", "best.near", "best.near_n")
    )


def _resolve_roots(forms_df: DataFrame, state: IterationStateStore) -> DataFrame:
    """Find the ``root`` of each word that has a form by pointer jumping, doubling the hops each iteration."""
    roots_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    iteration = 0
    changed = not roots_df.isEmpty()
    while changed:
        iteration = iteration + 1
        observation = Observation()
        joined_df = shuffle_join(
            roots_df, roots_df.toDF("root", "next"), ["root"], "left"
        )
        joined_df = joined_df.observe(observation, F.count("next").alias("words"))
        roots_df = state.store(
            joined_df.selectExpr("word", "coalesce(next, root) AS root"),
            f"roots-{iteration}",
        )
        changed = observation.get["words"] > 0
    return roots_df


def group_spelling_variants(
    vocabulary: DataFrame,
    dominance: int = 2,
    word_column: str = "word",
    count_column: str = "n",
    list_letters: int = 100_000,
) -> DataFrame:
    """Map each word in a vocabulary, such as the output of :func:`count_words`, to its canonical spelling.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point. Each ``word``
    is returned with its count ``n`` and neighbor count ``n_near``. Its ``form``, with count ``form_n``, is its
    most frequent neighbor if that is at least ``dominance`` times as frequent, and null otherwise; ties are
    broken by code-point order. Its ``root`` is the end of its chain of forms, or the word itself if it has none.

    Counts of duplicate words are summed. Rows with a null or empty word, or a null or non-positive count,
    are ignored. Empty input produces no rows, words may have any length, and no other columns are read.
    ``list_letters`` affects only partitioning, not the result.
    """
    if dominance < 2:
        raise ValueError(
            "dominance must be at least 2, or two words could be each other's form."
        )
    spark = vocabulary.sparkSession
    state = IterationStateStore(spark, "spelling")
    input_df = vocabulary.select(
        F.make_valid_utf8(word_column).alias("word"),
        F.col(count_column).cast("long").alias("n"),
    )
    words_df = state.store(
        input_df.filter("word <> '' AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n")),
        "words",
    )
    num_partitions = max(
        partitions_for_cores(spark), math.ceil(words_df.count() / _WORDS_PER_TASK)
    )
    neighbors_df = _find_similar_words(
        _build_bounded_lists(words_df, list_letters, state), num_partitions
    )
    is_dominant = f"near_n DIV {dominance} >= n"
    forms_df = shuffle_join(words_df, neighbors_df, ["word"], "left").selectExpr(
        "word",
        f"if({is_dominant}, near, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"if({is_dominant}, near_n, NULL) AS form_n",
    )
    forms_df = state.store(forms_df, "forms")
    return shuffle_join(
        forms_df, _resolve_roots(forms_df, state), ["word"], "left"
    ).selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
