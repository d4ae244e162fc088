"""Collocation mining: find n-grams whose parts rarely occur separately, at any split point.

All statistics are derived from one table of stripes. Its entries are the candidates, its totals are the counts
of their parts, and its largest entries identify the candidates that are subsumed by a longer phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.llm.common.groups import top_k_per_group
from roomtide.llm.lexicon.stripes import count_stripes, explode_stripes
from roomtide.operators.joins import shuffle_join
from roomtide.session import materialize

UNKNOWN_LANGUAGE = "und"


def dice_millionths(
    joint_count: Column, left_count: Column, right_count: Column
) -> Column:
    """Compute the Dice coefficient in integer millionths, rounded down. Exact for any 64-bit counts."""
    joint_count = joint_count.cast("decimal(20)")
    left_count = left_count.cast("decimal(20)")
    return F.call_function("div", joint_count * 2_000_000, left_count + right_count)


def _compute_phrase_stats(stripes_df: DataFrame) -> DataFrame:
    """Compute each phrase's candidate count ``a``, prefix count ``total``, and highest extension count ``longer``.

    A phrase contained in a frequent one has a one-word extension that is at least as frequent. The maximum
    over its own stripe and over the entries that end with it therefore covers all longer candidates.
    """
    candidates_df = (
        explode_stripes(stripes_df)
        .filter("size > 1")
        .selectExpr("lang", "string(phrase) AS phrase", "count")
    )
    entry_stats_df = candidates_df.selectExpr(
        "lang",
        "stack(2, phrase, count, NULL, substr(phrase, instr(phrase, ' ') + 1), NULL, count) AS (phrase, a, longer)",
    )
    prefix_stats_df = stripes_df.selectExpr(
        "lang", "string(prefix) AS phrase", "total", "array_max(next.count) AS longer"
    )
    return (
        entry_stats_df.unionByName(prefix_stats_df, allowMissingColumns=True)
        .groupBy(F.col("lang").cast("string").alias("lang"), "phrase")
        .agg(
            F.max("a").alias("a"),
            F.sum("total").alias("total"),
            F.max("longer").alias("longer"),
        )
    )


def _find_weakest_splits(candidates_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return each candidate with the statistics of its lowest-scoring split and the empty prefix's total ``n``."""
    # k >= 0 selects the first k words; k < 0 selects the last -k words.
    parts_df = candidates_df.selectExpr(
        "*", "regexp_count(phrase, ' ') AS cuts"
    ).selectExpr("*", "explode(sequence(-cuts, cuts)) AS k")
    parts_df = parts_df.withColumn("part", F.expr("substring_index(phrase, ' ', k)"))
    part_counts_df = (
        shuffle_join(parts_df, totals_df, ["lang", "part"])
        .groupBy("lang", "phrase", "a", "cuts")
        .agg(F.expr("map_from_entries(collect_list(struct(k, total))) AS totals"))
    )

    def score_split(k: Column) -> Column:
        left = F.col("totals")[k]
        right = F.col("totals")[k - F.col("cuts") - 1]
        return F.struct(
            dice_millionths(F.col("a"), left, right).alias("score"),
            k,
            left.alias("l"),
            right.alias("r"),
        )

    scored_df = part_counts_df.withColumn(
        "cut", F.array_min(F.transform(F.sequence(F.lit(1), "cuts"), score_split))
    )
    return scored_df.selectExpr(
        "lang", "phrase", "a", "cut.l", "cut.r", "totals[0] AS n", "cut.score"
    )


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumed_percent: int = 80,
    per_language: int = 2000,
    language_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Return the top ``per_language`` collocations of 2 to ``max_words`` words seen at least ``min_count`` times.

    Text is lowercased (A-Z only) and tokenized on whitespace. Phrases never cross ``.,;:!?`` or a line break,
    and overlapping occurrences are all counted. A phrase's ``score`` is its lowest :func:`dice_millionths` over
    all split points, with ties going to the first split. ``a`` is the phrase count, and ``l`` and ``r`` are the
    counts of its two parts. A phrase is dropped if a longer candidate contains it and has at least
    ``subsumed_percent`` percent of its count. Rows also include ``lang``, that language's token count ``n``,
    and the ``rank`` by score, then count, then the byte order of ``phrase``.

    A null language becomes 'und'. Null or empty text has no words, and long text is never truncated.
    Duplicate rows are all counted, empty input produces no rows, and no other columns are read.
    """
    if min_count < 1 or max_words < 2 or per_language < 1:
        raise ValueError(
            "min_count and per_language must be at least 1, and max_words at least 2."
        )
    texts_df = docs.select(
        F.coalesce(language_column, F.lit(UNKNOWN_LANGUAGE))
        .cast("binary")
        .alias("lang"),
        F.make_valid_utf8(F.coalesce(text_column, F.lit("")))
        .cast("binary")
        .alias("text"),
    )
    stats_df = materialize(
        _compute_phrase_stats(count_stripes(texts_df, max_words, min_count))
    )
    not_subsumed = f"longer IS NULL OR 100BD * longer < {subsumed_percent}BD * a"
    candidates_df = (
        stats_df.filter("a IS NOT NULL")
        .filter(not_subsumed)
        .select("lang", "phrase", "a")
    )
    totals_df = stats_df.filter(F.col("total") >= min_count).selectExpr(
        "lang", "phrase AS part", "total"
    )
    sort_order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked_df = top_k_per_group(
        _find_weakest_splits(candidates_df, totals_df),
        "lang",
        sort_order,
        per_language,
        candidates_df.count(),
    )
    return ranked_df.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )
