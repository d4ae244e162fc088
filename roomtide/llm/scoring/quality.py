"""A document quality classifier: a small calibrated MLP over pooled random-indexing word vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.errors import InputError
from roomtide.llm.common.frames import select_id_and_text, map_batches, releasing_memory
from roomtide.llm.common.texts import split_batches
from roomtide.llm.scoring.network import MlpClassifier, fit_mlp
from roomtide.llm.scoring.word_vectors import (
    NUM_FEATURES,
    learn_word_vectors,
    pool_word_vectors,
)

MAX_TRAINING_ROWS = 30_000
MIN_SCORE = 0.7

_CHUNK_BITS = 2


@dataclass(frozen=True)
class QualityModel:
    """Broadcast word vectors, the classifier trained on them, and the number of labelled examples used."""

    vectors: Broadcast
    network: MlpClassifier
    examples: int

    def score(self, text_column: str = "text") -> Column:
        """Return a column with the probability of label 1, computed from the text alone.

        A null text is treated as empty, long texts are never truncated, and identical texts get the same score.
        Scoring needs no shuffle.
        """

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})])
            scores = [
                self.network.probabilities(
                    pool_word_vectors(batch["text"], self.vectors.value)
                )
                for batch in batches
            ]
            return pa.array(np.concatenate([[], *scores]).round(10))

        return probability(text_column)

    def accepted(
        self, docs: DataFrame, min_score: float = MIN_SCORE, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with their columns unchanged.

        If the model had no labelled examples and ``docs`` is not empty, raise InputError instead of
        rejecting every row.
        """
        if not self.examples and not docs.isEmpty():
            raise InputError(
                "No document has a usable quality label, so none can be judged."
            )
        return docs.filter(self.score(text_column) >= min_score)


def _collect_training_examples(
    texts: DataFrame, sample: DataFrame, vectors: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and label of each sampled document, one partition at a time.

    Rows arrive in a deterministic order based on ``ticket``, the hash of the document id.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = pa.array(
                [
                    row.tobytes()
                    for row in pool_word_vectors(batch["text"], vectors.value)
                ]
            )
            yield batch.drop_columns("text").append_column("features", features)

    labelled_texts = texts.join(F.broadcast(sample), "doc_id").select(
        "ticket", "label", "text"
    )
    examples = (
        map_batches(
            labelled_texts, extract_features, "ticket long, label int, features binary"
        )
        .groupBy("ticket", "label")
        .agg(F.min("features").alias("features"))
        .repartitionById(
            1 << _CHUNK_BITS,
            F.shiftrightunsigned("ticket", 64 - _CHUNK_BITS).cast("int"),
        )
        .sortWithinPartitions("ticket")
    )
    features, labels = bytearray(), []
    for row in examples.toLocalIterator():
        features += row.features
        labels.append(row.label)
    return np.frombuffer(features, "f4").reshape(-1, NUM_FEATURES), np.array(
        labels, int
    )


@releasing_memory()
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Learn word vectors from all texts and train the classifier on at most ``max_training_rows`` labelled ones.

    Rows are sampled by a hash of the id, so training is reproducible. Labels other than 0 or 1, or without a
    matching document, are ignored. Ids are deduplicated, keeping the lowest label. If there are no usable
    labels, every score is 0.5. No other column of either table is read.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    vectors = docs.sparkSession.sparkContext.broadcast(learn_word_vectors(texts))
    sample = (
        labels.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.col(label_column).alias("label"),
        )
        .filter("double(label) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "semi")
        .withColumn("ticket", F.xxhash64("doc_id"))
        .orderBy("ticket")
        .limit(max_training_rows)
    )
    features, training_labels = _collect_training_examples(texts, sample, vectors)
    return QualityModel(
        vectors, fit_mlp(features, training_labels), len(training_labels)
    )
