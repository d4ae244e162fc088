"""Tests for data transfer between Spark and the numerical code in Python workers."""

import re
from datetime import date

import pyarrow as pa

from roomtide.models import tasks
from roomtide.plans.models import FoldPlan, GlmPlan
from tests.builders import make_demand_rows, write_tables


def test_penalty_search_udf_output_excludes_terms_and_test_dates(
    spark, tmp_path, capsys
):
    tables = write_tables(tmp_path, model_input=make_demand_rows("inn", 40, [1]))
    search_df = GlmPlan(FoldPlan.from_folder(spark, tables)).penalty_search
    search_df.explain()
    (cogroup_node,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "FlatMapCoGroupsInArrow" in line
    ]
    output_columns = re.findall(r"(\w+)#", cogroup_node.rpartition("[")[2])
    assert "test_mae" in output_columns and not {"terms", "test_dates"} & set(
        output_columns
    )
    assert not search_df.filter("selected AND inner_mae > 0").isEmpty()


def test_array_columns_are_converted_once_per_column(monkeypatch):
    calls, original_vector = [], tasks.vector
    monkeypatch.setattr(
        tasks, "vector", lambda values: calls.append(values) or original_vector(values)
    )
    dates = [
        [date(1970, 1, day) for day in range(1, 1 + count)] for count in (1, 3, 0, 2)
    ]
    table = pa.table(
        {"fold": [0, 1, 2, 3], "dates": dates, "terms": [["a"], ["b", "c"], ["d"], []]}
    )
    records = tasks._to_records(pa.concat_tables([table.slice(1), table.slice(0, 1)]))
    assert [
        (record["fold"], record["dates"].tolist(), record["terms"].tolist())
        for record in records
    ] == [
        (1, [0, 1, 2], ["b", "c"]),
        (2, [], ["d"]),
        (3, [0, 1], []),
        (0, [0], ["a"]),
    ]
    assert len(calls) == 2
