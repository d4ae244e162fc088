"""Test that each corpus pipeline stage removes its injected test cases and leaves most other data intact."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from roomtide.errors import InputError
from roomtide.llm.queries import read_table
from roomtide.session import IterationStateStore
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    random_text,
    collect_sorted_tuples,
)

JUNK, COPY, NEAR_COPY, QUOTING, EMPTY = range(10_000, 10_005)


def test_each_stage_removes_injected_junk_or_duplicates(spark, small_tables):
    docs = read_table(spark, small_tables, "documents")
    high_quality_df = docs.join(
        read_table(spark, small_tables, "labels").filter("quality = 1"), "doc_id"
    ).orderBy("doc_id")
    texts = [row.text for row in high_quality_df.collect()]
    first, second, third, fourth = [text for text in texts if len(text) > 3000][:4]
    injected_texts = {
        JUNK: "WIN!! " * 300,
        COPY: first,
        NEAR_COPY: f"{second} And more.",
        QUOTING: f"{' '.join(reversed(third.split(' ')))} {fourth[1000:1600]}",
        EMPTY: None,
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()]
    docs = docs.union(spark.createDataFrame(rows, docs.schema))
    state_store = IterationStateStore(spark, "stages")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = state_store.store(stage(spark, docs, small_tables), name)
        assert docs.dtypes == input_df.dtypes
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    after_quality, after_exact, after_minhash, after_suffix_array = stage_outputs

    assert (
        JUNK not in after_quality and {COPY, NEAR_COPY, QUOTING} <= after_quality.keys()
    )
    assert len(set(texts) - set(after_quality.values())) <= 0.02 * len(texts)
    assert [doc_id for doc_id, text in after_exact.items() if text == first] == [COPY]
    assert (
        NEAR_COPY in after_exact
        and NEAR_COPY not in after_minhash
        and len(after_minhash) > 0.85 * len(after_exact)
    )
    assert (
        after_suffix_array.keys() == after_minhash.keys()
        and fourth[1100:1500] not in after_suffix_array[QUOTING]
    )
    assert (
        len(after_suffix_array[QUOTING]) > 0.95 * len(third)
        and docs.filter("n_chars <> length(text)").isEmpty()
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert {
        row.doc_id for row in packed_df.select("doc_id").collect()
    } == after_suffix_array.keys()


LONG = random_text(1, 100_000)
TWICE = random_text(2, 60)
EDGE_CASE_ROWS = [(1, None), (2, ""), (3, TWICE), (3, TWICE), (None, TWICE), (4, LONG)]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("exact_dedup", [(2, ""), *EDGE_CASE_ROWS[3:]]),
        ("minhash_dedup", [*EDGE_CASE_ROWS[:2], *EDGE_CASE_ROWS[3:]]),
        ("suffix_array_dedup", [*EDGE_CASE_ROWS[:2], (3, ""), *EDGE_CASE_ROWS[3:]]),
    ],
    ids=["exact", "near", "passages"],
)
def test_dedup_stages_handle_edge_cases_and_preserve_clashing_columns(
    spark, tiny_tables, name, expected
):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = dict(corpus_pipeline.STAGES)[name](spark, docs, tiny_tables)
    assert collect_sorted_tuples(deduped_df, "*") == sort_rows(
        (*row, *docs.columns[2:]) for row in expected
    )


def test_quality_stage_handles_edge_cases_and_requires_labels(spark, tmp_path):
    labelled_rows = [
        (n, random_text(n, 10 * n) if n % 2 else " " * (n % 3)) for n in range(10, 110)
    ]
    labels = {
        "doc_id": [n for n, _ in labelled_rows],
        "quality": [n % 2 for n, _ in labelled_rows],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    docs = make_documents_df(spark, EDGE_CASE_ROWS + labelled_rows)
    accepted_df = corpus_pipeline.keep_good_text(spark, docs, str(tmp_path)).filter(
        "coalesce(doc_id, 0) < 10"
    )
    assert collect_sorted_tuples(accepted_df, "*") == sort_rows(
        (*row, *docs.columns[2:]) for row in EDGE_CASE_ROWS[2:]
    )
    with pytest.raises(InputError):
        corpus_pipeline.keep_good_text(
            spark, make_documents_df(spark, EDGE_CASE_ROWS), str(tmp_path)
        )


def test_packing_stage_handles_edge_cases(spark, tiny_tables):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "the"),
        (4, "\n" * 1_200_000),
    ]
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, rows), tiny_tables
    )
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == {
        1: 1,
        2: 1,
        3: 6,
        None: 2,
        4: 600_001,
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path, tiny_tables):
    for name in ("documents", "labels"):
        empty_table = pa.Table.from_pylist(
            [], pq.read_schema(f"{tiny_tables}/{name}.parquet")
        )
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
