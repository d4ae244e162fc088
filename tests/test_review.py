"""End-to-end test of the review job, from CLI invocation to output files."""

import json

from roomtide import cli
from tests.builders import make_demand_rows, write_tables
from tests.compare import read_csv_rows


def test_hotel_verdicts_match_simulated_price_elasticity(spark, tmp_path):
    elasticities = {"falls": -1.5, "rises": 1.5, "unclear": 0.0}
    input_rows = [
        row
        for hotel_id, value in elasticities.items()
        for row in make_demand_rows(hotel_id, 60, elasticity=value)
    ]
    tables = write_tables(
        tmp_path, model_input=input_rows + make_demand_rows("unmeasured", 3)
    )
    output = tmp_path / "review"
    cli_args = [
        "--model-input",
        tables,
        "--layout",
        "table",
        "--seeds",
        "42",
        "--max-bins",
        "16",
    ]
    assert cli.main(["review", *cli_args, "--output", str(output)]) == 0

    elasticity_rows = read_csv_rows(output / "price_evidence")
    assert {row["hotel_id"]: row["verdict"] for row in elasticity_rows} == {
        n: n for n in [*elasticities, "unmeasured"]
    }
    summary = json.loads((output / "run_summary.json").read_text())
    assert (
        summary["status"] == "finished"
        and [row["hotels"] for row in summary["portfolio"]] == [1] * 4
    )
    for table in ("clustered_coefficients", "price_response", "learning_curve"):
        assert {row["hotel_id"] for row in read_csv_rows(output / table)} == set(
            elasticities
        )
