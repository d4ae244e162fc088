"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return the ``documents`` schema. Each stage's output is checkpointed to shared storage, so losing an
executor requires recomputing at most the current stage.

Every stage processes texts without truncation and returns empty output for empty input. All but the last
pass extra columns through, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm.dedup.exact import drop_exact_copies
from roomtide.llm.dedup.near import drop_near_copies
from roomtide.llm.dedup.suffixes import remove_repeated_strings
from roomtide.llm.queries import (
    SEQUENCE_TOKENS,
    quality_model,
    read_table,
    build_training_pieces,
)
from roomtide.llm.tokens.packing import pack_chunks
from roomtide.session import IterationStateStore


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string, and duplicate rows get the same result. Raises InputError if
    the input is non-empty but no document has a usable label.
    """
    return quality_model(docs, sf_dir).accepted(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the document with the largest id.

    Null and empty texts are treated as equal. Duplicate rows collapse to one, and rows with a null id are kept.
    """
    return drop_exact_copies(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on five-word shingles), keeping the smallest id.

    Rows with null or empty text or a null id never match and are kept. Duplicate rows collapse to one.
    """
    return drop_near_copies(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte substring and recompute ``n_chars``.

    No rows are dropped, even if their text becomes empty, as it does for a duplicate row. Null text stays
    null, and rows with a null id keep their text.
    """
    deduped_df = remove_repeated_strings(docs).select("document.*")
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and assign each chunk of token ids a position in a training sequence.

    Null or empty text yields one chunk containing only the EOS token. Duplicate rows are packed separately.
    """
    return pack_chunks(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_text),
    ("exact_dedup", keep_one_exact_copy),
    ("minhash_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("sequence_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    state_store = IterationStateStore(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = state_store.store(stage(spark, docs, sf_dir), name)
    return docs
