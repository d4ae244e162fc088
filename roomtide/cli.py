"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from functools import partial
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from roomtide.errors import EmptyRunError, InputError
from roomtide.jobs import exports, forecast, incremental, modelling, pooled
from roomtide.jobs.extract import run_extract
from roomtide.jobs.hotel_files import export_hotel_files
from roomtide.jobs.interval import run_interval_job
from roomtide.jobs.preprocessing import run_preprocessing
from roomtide.jobs.review import run_model_review
from roomtide.jobs.validation import run_validation
from roomtide.jobs.wide_import import import_wide_csv
from roomtide.session import build_session, materialize
from roomtide.settings import (
    IntervalSettings,
    ModelSettings,
    PanelSettings,
    parse_hotel_list,
)
from roomtide.sources.database import Connection, database_sources
from roomtide.sources.model_lines import read_model_table, read_wide_export
from roomtide.sources.named_files import verify_files
from roomtide.sources.tables import Sources
from roomtide.streaming.prices import LiveCompetitorLows, LiveMarket, LiveOwnPrices
from roomtide.streaming.reservations import LiveDemand, LiveReservations

S = TypeVar("S")
Options = argparse.Namespace


def _parse_seeds(text: str) -> tuple[int, ...]:
    return tuple(int(seed) for seed in text.split(",") if seed.strip())


_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_ARG = {"action": "store_const", "const": True}
_OPTIONS = {
    "input": {"help": "folder of Parquet tables; without it, the database is read"},
    "db-config": {
        "type": Path,
        "help": "JSON file of database settings; default: DB_* variables",
    },
    "output": {"required": True, "help": "folder to write to"},
    "hotels": {"type": parse_hotel_list, "help": "ids separated by commas, or ALL"},
    "strict-hotels": _FLAG_ARG
    | {"help": "fail, not run all hotels, if none listed is active"},
    "stay-start": _DATE_ARG | {"help": "first night"},
    "stay-end": _DATE_ARG | {"help": "last night"},
    "decision-start": _DATE_ARG | {"help": "first decision day"},
    "price-start": _DATE_ARG
    | {"help": "start of the prices used; default: the start of the run"},
    "realized-cutoff": _DATE_ARG | {"help": "label for the reports; default: today"},
    "no-fill": {
        "dest": "fill_prices",
        "action": "store_false",
        "help": "leave price gaps open",
    },
    "gzip": {
        "action": "store_true",
        "help": "write .csv.gz files, which take a fraction of the disk",
    },
    "model-input": {"required": True, "help": "where the model input lies"},
    "layout": {
        "choices": ["preprocessed", "wide-csv", "table"],
        "default": "preprocessed",
        "help": "a preprocessing output folder, CSV files with competitor columns, or a table folder",
    },
    "seeds": {"type": _parse_seeds, "help": "shuffle seeds separated by commas"},
    "outer-folds": {
        "type": int,
        "default": ModelSettings.outer.folds,
        "help": "folds for scoring",
    },
    "inner-folds": {
        "type": int,
        "default": ModelSettings.inner.folds,
        "help": "folds for tuning",
    },
    "primary-target": {"help": "column that the models predict"},
    "secondary-target": {"help": "column for the secondary diagnostics"},
    "split-scheme": {"help": "label for the results"},
    "no-trees": {
        "dest": "with_trees",
        "action": "store_false",
        "help": "skip the boosted trees",
    },
    "max-bins": {
        "type": int,
        "default": ModelSettings.trees.max_bins,
        "help": "split points per feature",
    },
    "models": {"required": True, "help": "folder of the stored models"},
    "last-night": _DATE_ARG
    | {"default": forecast.LAST_TRAINING_NIGHT, "help": "last night to learn from"},
    "penalty": {
        "type": float,
        "default": pooled.PENALTY,
        "help": "ridge penalty of the shared coefficients",
    },
    "folder": {
        "required": True,
        "help": "a table that was written with a file per hotel",
    },
    "predict-only": {
        "action": "store_true",
        "help": "use the stored models as they are",
    },
    "readers": {"type": int, "default": 8, "help": "database connections per table"},
    "open-ended": {
        "action": "store_true",
        "help": "copy later nights too, as the interval job needs",
    },
    "resume": {"action": "store_true", "help": "reuse a finished preprocessing run"},
    "shape": {
        "choices": ["by-hotel", "hotel-files", "stacked", "stacked-csv", "interval"],
        "default": "by-hotel",
        "help": "per hotel, its competitor prices or its complete tables; all hotels' model input, as"
        " Parquet or with every cell as CSV; or the interval panel per hotel",
    },
    "changed-since": {
        "type": datetime.fromisoformat,
        "help": "only hotels with newer reservations",
    },
    "extract-no": {
        "type": int,
        "required": True,
        "help": "number to record for this extract",
    },
    "table": {
        "choices": [
            "reservations",
            "demand",
            "own-prices",
            "competitor-lows",
            "market",
        ],
        "required": True,
        "help": "the table to keep current",
    },
    "landing": {
        "required": True,
        "help": "folder in which the feed's Parquet files arrive",
    },
    "every": {
        "help": "keep running, with a batch every such interval (say '5 minutes')"
    },
}
_SOURCE_OPTIONS = ["input", "db-config", "readers", "output"]
_SCOPE_OPTIONS = ["hotels", "strict-hotels", "stay-start", "stay-end"]
_PANEL_OPTIONS = [
    *_SOURCE_OPTIONS,
    *_SCOPE_OPTIONS,
    "price-start",
    "realized-cutoff",
    "no-fill",
]
_TARGET_OPTIONS = ["primary-target", "secondary-target"]
_CV_OPTIONS = ["seeds", "outer-folds", "inner-folds", *_TARGET_OPTIONS, "split-scheme"]


def _build_settings(settings_cls: type[S], options: Options) -> S:
    overrides = {
        name: value for name, value in vars(options).items() if value is not None
    }
    if start := overrides.get("stay_start") or overrides.get("decision_start"):
        overrides.setdefault("price_start", start)
    overrides.setdefault("realized_cutoff", date.today())
    return settings_cls(
        **{
            field.name: overrides[field.name]
            for field in fields(settings_cls)
            if field.name in overrides
        }
    )


def _build_model_settings(options: Options) -> ModelSettings:
    settings = _build_settings(ModelSettings, options)
    return replace(
        settings,
        outer=replace(settings.outer, folds=options.outer_folds),
        inner=replace(settings.inner, folds=options.inner_folds),
        trees=replace(settings.trees, max_bins=options.max_bins),
    )


def _load_connection(options: Options) -> Connection:
    if options.db_config:
        return Connection.postgres(json.loads(options.db_config.read_text("utf-8")))
    return Connection.from_environment(os.environ)


def _load_sources(spark: SparkSession, options: Options) -> Sources:
    if options.input:
        return Sources.from_folder(spark, options.input)
    settings = _build_settings(PanelSettings, options)
    return database_sources(
        spark,
        _load_connection(options),
        settings.stay_start,
        settings.stay_end,
        options.readers,
    )


def _cmd_extract(spark: SparkSession, options: Options) -> DataFrame:
    """Copy the source tables of a hotel scope and stay window from the database into files."""
    connection = _load_connection(options)
    settings = _build_settings(PanelSettings, options)
    return run_extract(
        spark, connection, options.output, settings, options.readers, options.open_ended
    )


def _cmd_validate(spark: SparkSession, options: Options) -> DataFrame:
    """Split the feeds into accepted and quarantined rows."""
    return run_validation(_load_sources(spark, options), options.output)


def _cmd_interval(spark: SparkSession, options: Options) -> DataFrame:
    """Write the interval panel: long, wide and with features."""
    settings = _build_settings(IntervalSettings, options)
    return run_interval_job(
        _load_sources(spark, options), options.output, settings, options.gzip
    )


def _cmd_preprocess(spark: SparkSession, options: Options) -> DataFrame:
    """Write the as-of panel, the model input and the quality reports."""
    settings = _build_settings(PanelSettings, options)
    return run_preprocessing(
        _load_sources(spark, options), options.output, settings, compress=options.gzip
    )


def _cmd_export(spark: SparkSession, options: Options) -> DataFrame:
    """Write wide tables with one set of columns per competitor."""
    if options.gzip and options.shape != "hotel-files":
        raise InputError("Of the exports, only --shape hotel-files takes --gzip.")
    export_fn, settings_cls = {
        "by-hotel": (exports.export_by_hotel, PanelSettings),
        "hotel-files": (
            partial(export_hotel_files, compress=options.gzip),
            PanelSettings,
        ),
        "stacked": (exports.export_stacked, PanelSettings),
        "stacked-csv": (partial(exports.export_stacked, dense=True), PanelSettings),
        "interval": (exports.export_interval_by_hotel, IntervalSettings),
    }[options.shape]
    return export_fn(
        _load_sources(spark, options),
        options.output,
        _build_settings(settings_cls, options),
    )


def _cmd_verify(spark: SparkSession, options: Options) -> DataFrame:
    """Check that the files of a table are all there and unchanged, for instance after copying it."""
    file_states = materialize(verify_files(spark, options.folder))
    if invalid_files := file_states.filter("state <> 'intact'").orderBy("file").take(5):
        raise InputError(
            "; ".join(f"{row.file} is {row.state}" for row in invalid_files)
        )
    return file_states


def _cmd_import(spark: SparkSession, options: Options) -> DataFrame:
    """Bring wide model-input CSV files, each with its own competitor columns, into one table."""
    return import_wide_csv(
        spark,
        options.model_input,
        options.output,
        _build_settings(ModelSettings, options),
    )


def _read_model_input(spark: SparkSession, options: Options) -> DataFrame:
    wide_reader = partial(
        read_wide_export, settings=_build_settings(ModelSettings, options)
    )
    readers = {"table": read_model_table, "wide-csv": wide_reader}
    return readers.get(options.layout, modelling.read_preprocessed)(
        spark, options.model_input
    )


def _cmd_model(spark: SparkSession, options: Options) -> DataFrame:
    """Cross-validate the demand models and write all result tables."""
    model_input = _read_model_input(spark, options)
    return modelling.run_model_comparison(
        model_input, options.output, _build_model_settings(options)
    )


def _cmd_review(spark: SparkSession, options: Options) -> DataFrame:
    """Show per hotel how far regression and trees agree on the effect of its price, and where the trees overfit."""
    return run_model_review(
        _read_model_input(spark, options),
        options.output,
        _build_model_settings(options),
    )


def _cmd_forecast(spark: SparkSession, options: Options) -> DataFrame:
    """Train and store a model per hotel, and predict the nights after the last one learnt from."""
    model_input = _read_model_input(spark, options)
    forecast_args = (options.last_night, _build_settings(ModelSettings, options))
    if not options.predict_only:
        forecast.train_models(model_input, options.models, *forecast_args)
    return forecast.predict_demand(
        model_input, options.models, options.output, *forecast_args
    )


def _cmd_pooled(spark: SparkSession, options: Options) -> DataFrame:
    """Fit, store and score one price model for all hotels, with a demand level for each."""
    model_input = _read_model_input(spark, options)
    settings = _build_settings(ModelSettings, options)
    return pooled.run_pooled_model(
        model_input, options.output, options.last_night, options.penalty, settings
    )


def _cmd_end_to_end(spark: SparkSession, options: Options) -> DataFrame:
    """Preprocess, then score the models on the written model input."""
    settings = _build_settings(PanelSettings, options), _build_model_settings(options)
    return modelling.run_end_to_end(
        _load_sources(spark, options),
        options.output,
        *settings,
        options.resume,
        options.gzip,
    )


def _cmd_refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Create a stored as-of panel, or bring it up to date."""
    sources = _load_sources(spark, options)
    settings = _build_settings(PanelSettings, options)
    store = incremental.get_panel_store(spark, options.output)
    if options.changed_since:
        return incremental.rerun_changed_hotels(
            sources, store, options.changed_since, settings
        )
    incremental.refresh_panel(sources, store, settings)
    return store.read()


def _cmd_merge(spark: SparkSession, options: Options) -> DataFrame:
    """Merge an extract of reservations into a stored table of current versions."""
    store = incremental.get_reservation_store(spark, options.output)
    incremental.merge_reservations(
        store, _load_sources(spark, options)["reservations"], options.extract_no
    )
    return store.read()


def _cmd_stream(spark: SparkSession, options: Options) -> DataFrame:
    """Keep a table current from the files that a feed delivers."""
    if options.table == "reservations":
        stream = LiveReservations(spark, options.output)
    elif options.table == "market":
        hotels = _load_sources(spark, options)["hotels"]
        stream = LiveMarket(
            spark, options.output, hotels, _build_settings(IntervalSettings, options)
        )
    else:
        stream_classes = {
            "demand": LiveDemand,
            "own-prices": LiveOwnPrices,
            "competitor-lows": LiveCompetitorLows,
        }
        stream = stream_classes[options.table](
            spark, options.output, _build_settings(PanelSettings, options)
        )
    stream.start(options.landing, interval=options.every).awaitTermination()
    return stream.table.read()


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], DataFrame], list[str]]] = {
    "extract": (
        _cmd_extract,
        ["db-config", "readers", "output", *_SCOPE_OPTIONS, "open-ended"],
    ),
    "validate": (_cmd_validate, _SOURCE_OPTIONS),
    "interval": (
        _cmd_interval,
        [
            *_SOURCE_OPTIONS,
            "hotels",
            "strict-hotels",
            "decision-start",
            "price-start",
            "gzip",
        ],
    ),
    "preprocess": (_cmd_preprocess, [*_PANEL_OPTIONS, "gzip"]),
    "export": (_cmd_export, [*_PANEL_OPTIONS, "decision-start", "shape", "gzip"]),
    "verify": (_cmd_verify, ["folder"]),
    "import": (
        _cmd_import,
        ["model-input", "output", "hotels", "stay-start", "stay-end", *_TARGET_OPTIONS],
    ),
    "model": (
        _cmd_model,
        [
            "model-input",
            "layout",
            "output",
            "hotels",
            "stay-start",
            "stay-end",
            "realized-cutoff",
        ]
        + [*_CV_OPTIONS, "no-trees", "max-bins"],
    ),
    "review": (
        _cmd_review,
        [
            "model-input",
            "layout",
            "output",
            "hotels",
            "stay-start",
            "stay-end",
            *_CV_OPTIONS,
            "max-bins",
        ],
    ),
    "end-to-end": (
        _cmd_end_to_end,
        [*_PANEL_OPTIONS, *_CV_OPTIONS, "no-trees", "max-bins", "resume", "gzip"],
    ),
    "forecast": (
        _cmd_forecast,
        [
            "model-input",
            "layout",
            "models",
            "output",
            "hotels",
            "stay-start",
            "last-night",
            "predict-only",
        ],
    ),
    "pooled": (
        _cmd_pooled,
        [
            "model-input",
            "layout",
            "output",
            "hotels",
            "stay-start",
            "stay-end",
            "last-night",
            "penalty",
        ],
    ),
    "refresh": (_cmd_refresh, [*_PANEL_OPTIONS, "changed-since"]),
    "merge": (_cmd_merge, [*_SOURCE_OPTIONS, "extract-no"]),
    "stream": (
        _cmd_stream,
        [
            "table",
            "landing",
            "every",
            *_SOURCE_OPTIONS,
            "stay-start",
            "stay-end",
            "price-start",
        ],
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "roomtide", description="Hotel demand panels and models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and preview its result. On invalid input or an empty run, print the error and return 1."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roomtide").setLevel(logging.INFO)
    try:
        options.job(build_session(), options).show(truncate=40)
    except (ValueError, EmptyRunError) as error:
        print(f"roomtide: {error}", file=sys.stderr)
        return 1
    return 0
