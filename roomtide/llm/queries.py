"""Queries that run each corpus operator on a folder of tables, reducing large outputs to digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm.archives.warc import read_archive, write_archive
from roomtide.llm.dedup.chunks import remove_repeated_chunks
from roomtide.llm.dedup.exact import find_exact_duplicates
from roomtide.llm.dedup.near import NearDuplicateSettings, find_near_duplicates
from roomtide.llm.dedup.suffixes import remove_repeated_strings
from roomtide.llm.lexicon.collocations import mine_collocations
from roomtide.llm.nearest import quantise, top_inner_products
from roomtide.llm.pages.line_blocks import extract_main_text
from roomtide.llm.scoring.language_model import fit_language_model
from roomtide.llm.scoring.quality import MIN_SCORE, QualityModel, fit_quality_model
from roomtide.llm.tokens.bpe import encode_and_decode, read_ranks
from roomtide.llm.tokens.packing import pack_chunks
from roomtide.llm.tokens.pieces import cut_into_pieces
from roomtide.llm.tokens.words import resolve_vocabulary_path
from roomtide.session import new_work_dir

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _is_holdout(num_folds: int) -> Column:
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> 2")


def _summarize_removed_spans(deduplicated_df: DataFrame) -> DataFrame:
    span_count_expr = "bigint(size(removed)) AS n_spans"
    digest_expr = "sha2(kept_bytes, 256) AS kept_sha256"
    return deduplicated_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", span_count_expr, digest_expr
    )


def quality_model(docs_df: DataFrame, folder: str) -> QualityModel:
    """Fit a quality classifier on ``docs_df`` and the folder's labels, holding out a quarter for evaluation."""
    return fit_quality_model(
        docs_df,
        read_table(docs_df.sparkSession, folder, "labels").filter(~_is_holdout(4)),
    )


def build_training_pieces(docs_df: DataFrame) -> DataFrame:
    """Split documents into chunks of byte-level BPE ids that fit a sequence, and add a checksum of the ids."""
    chunks_df = cut_into_pieces(
        docs_df,
        resolve_vocabulary_path("byte_bpe_50k.json"),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every previously seen 100-byte substring and summarise the removals per document."""
    return _summarize_removed_spans(
        remove_repeated_strings(read_table(spark, folder, "documents"))
    )


def chunk_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of previously seen content-defined chunks and summarise the removals per document."""
    return _summarize_removed_spans(
        remove_repeated_chunks(read_table(spark, folder, "documents"))
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new WARC archive with deduplicated payloads, then read them back."""
    archive_dir = new_work_dir(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive_dir)
    return read_archive(spark, archive_dir).drop("url", "payload")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and its holdout flag."""
    docs_df = read_table(spark, folder, "documents")
    score = quality_model(docs_df, folder).score()
    scored_df = docs_df.select(
        "doc_id", _is_holdout(4).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under unigram and trigram models trained on six of seven folds."""
    docs_df = read_table(spark, folder, "documents")
    model = fit_language_model(docs_df.filter(~_is_holdout(7)))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs_df).select(
        "doc_id",
        _is_holdout(7).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case; the largest id in each group is the one to keep."""
    return find_exact_duplicates(
        read_table(spark, folder, "documents"), keep="largest"
    ).drop("row_key")


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents whose three-word shingles are at least 85% similar."""
    settings = NearDuplicateSettings(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_table(spark, folder, "documents"), settings).drop(
        "row_key"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return the position of each chunk."""
    return pack_chunks(
        build_training_pieces(read_table(spark, folder, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten inner-product neighbours of every hundredth embedding, quantised in steps of 1/1024."""
    vectors_df = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise("embedding", 1024).alias("vector")
    )
    return top_inner_products(vectors_df.filter("vec_id % 100 = 0"), vectors_df)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    ranks = read_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    return encode_and_decode(read_table(spark, folder, "documents"), ranks).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    return mine_collocations(read_table(spark, folder, "documents"))


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of every page as plain text."""
    return extract_main_text(read_table(spark, folder, "pages"))
