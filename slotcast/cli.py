"""The command line. Every job is a function of the library too."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame

from slotcast import queries
from slotcast.plans.blend import THIRD, WEIGHTS, run_blend, third_booster
from slotcast.plans.forecast import run_forecast
from slotcast.plans.importance_report import run_importance_report
from slotcast.plans.own_learner import run_own_learner
from slotcast.plans.profile_report import run_profile_report
from slotcast.plans.recipes import FORECASTS, ForecastRecipe
from slotcast.plans.serving import score_slots
from slotcast.session import get_session
from slotcast.sources.raw_text import read_raw_files
from slotcast.sources.slot_exports import ingest_exports
from slotcast.sources.tables import Warehouse, read_table
from slotcast.storage import write_table

_PATH_OPTION_HELP = {
    "data": "folder of tables, each NAME.parquet or NAME.csv",
    "slots": "slot table, as Parquet or headered CSV",
    "model": "model folder that 'forecast --save-model' or 'learner' wrote",
    "regressor": "folder in which an unfitted MLlib regressor was saved",
    "files": "CSV file, folder or pattern, or a Parquet table of file bodies",
    "output": "folder to write to",
}

# The fields of ``Settings`` that a forecast can be given in place of its version's own.
_TRAINING_OPTION_TYPES = {
    "max_rounds": int,
    "depth": int,
    "learning_rate": float,
    "patience": int,
    "bins": int,
}


def discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the functions of a module that take a session and a data folder."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """All queries of ``slotcast.queries``."""
    modules = pkgutil.iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    return dict(
        item
        for module in modules
        for item in discover_queries(importlib.import_module(module.name)).items()
    )


def run_query(
    function: Callable[..., DataFrame], data_dir: str, output_dir: str
) -> None:
    options = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(function).parameters
        else {}
    )
    write_table(
        function(get_session(), data_dir, **options), f"{output_dir}/result"
    ).show(5)


def forecast(args: argparse.Namespace) -> None:
    """Build features, cross-validate a version of the forecast and write its submission."""
    recipe = _build_recipe(args)
    result = run_forecast(
        recipe,
        *_load_tables(args),
        args.output,
        save_model=args.save_model,
        resumable=args.resumable,
    )
    print(json.dumps(result.report, indent=2))


def blend(args: argparse.Namespace) -> None:
    """Train versions 10 and 9 and MLlib's boosted trees on shared folds, and submit their weighted mean."""
    inputs = _load_tables(args)
    weights = dict(zip(WEIGHTS, args.weights))
    recipes = [
        FORECASTS[name].quick() if args.quick else FORECASTS[name]
        for name in weights
        if name != THIRD
    ]
    _, report = run_blend(
        recipes, third_booster(args.quick), weights, *inputs, args.output
    )
    print(json.dumps(report, indent=2))


def learner(args: argparse.Namespace) -> None:
    """Cross-validate an MLlib regressor, select its inputs, refit, save and submit."""
    inputs = _load_tables(args)
    regressor = DefaultParamsReader.loadParamsInstance(args.regressor, get_session())
    recipe = FORECASTS[args.features].features
    result = run_own_learner(
        regressor, *inputs, args.output, recipe, args.rules, args.importance
    )
    print(json.dumps(result.report, indent=2))


def score(args: argparse.Namespace) -> None:
    """Forecast raw slots with a saved model."""
    score_slots(
        args.model,
        read_table(get_session(), args.slots, args.quarantine),
        f"{args.output}/submission.csv",
    )


def profile(args: argparse.Namespace) -> None:
    """Write the profile reports of a training table."""
    run_profile_report(
        read_table(get_session(), args.slots, args.quarantine), args.output
    )


def importance(args: argparse.Namespace) -> None:
    """Report the leading features and feature families of score files."""
    report = run_importance_report(get_session(), args.files, args.output)
    report.where("section = 'top10'").orderBy("file_name", "score_rank").show(
        truncate=False
    )


def ingest(args: argparse.Namespace) -> None:
    """Load raw CSV slot exports into a typed table, and quarantine their bad lines."""
    ingest_exports(read_raw_files(get_session(), args.files), args.output)


def query(args: argparse.Namespace) -> None:
    """Run a named query, and write its result and any files of its own."""
    run_query(get_named_queries()[args.name], args.data, args.output)


def catalogue(_: argparse.Namespace) -> None:
    """List the named queries and what each returns."""
    summaries = {
        name: inspect.getdoc(function).splitlines()[0]
        for name, function in get_named_queries().items()
    }
    sys.stdout.write(
        "".join(f"{name}: {summary}\n" for name, summary in summaries.items())
    )


def _load_tables(
    args: argparse.Namespace,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    tables = Warehouse(get_session(), args.data, args.quarantine)
    return tables.train, tables.test, tables.layouts_if_any


def _build_recipe(args: argparse.Namespace) -> ForecastRecipe:
    recipe = FORECASTS[args.version].quick() if args.quick else FORECASTS[args.version]
    budget = {
        field: getattr(args, field)
        for field in _TRAINING_OPTION_TYPES
        if getattr(args, field) is not None
    }
    features = replace(
        recipe.features, own_summaries=args.own_summaries, fold_seed=args.fold_seed
    )
    try:
        return replace(
            recipe, features=features, settings=replace(recipe.settings, **budget)
        )
    except ValueError as error:
        sys.exit(f"slotcast: {error}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slotcast", description="Warehouse delay forecasting on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(job: Callable, *locations: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        for location in locations:
            sub.add_argument(
                f"--{location}", required=True, help=_PATH_OPTION_HELP[location]
            )
        return sub

    training = command(forecast, "data", "output")
    training.add_argument("version", choices=FORECASTS)
    training.add_argument(
        "--quick",
        action="store_true",
        help="boost shallow trees on coarse bins at a high rate",
    )
    training.add_argument(
        "--save-model", action="store_true", help="also save the model, as OUTPUT/model"
    )
    training.add_argument(
        "--resumable",
        action="store_true",
        help="store growing models, and go on from stored ones",
    )
    training.add_argument(
        "--own-summaries",
        action="store_true",
        help="summarise test scenarios from their own slots",
    )
    training.add_argument(
        "--fold-seed",
        type=int,
        help="hash the folds, so that they stay as the tables grow",
    )
    for field, kind in _TRAINING_OPTION_TYPES.items():
        training.add_argument(
            f"--{field.replace('_', '-')}",
            type=kind,
            help="override the version's own value",
        )
    blending = command(blend, "data", "output")
    blending.add_argument(
        "--quick",
        action="store_true",
        help="boost shallow trees on coarse bins at a high rate",
    )
    blending.add_argument(
        "--weights",
        type=float,
        nargs=3,
        default=list(WEIGHTS.values()),
        metavar=tuple(WEIGHTS),
    )
    own = command(learner, "regressor", "data", "output")
    own.add_argument(
        "--features",
        choices=FORECASTS,
        default="v3",
        help="version whose inputs are built",
    )
    own.add_argument(
        "--rules", choices=("top", "prune"), nargs="+", default=("top", "prune")
    )
    own.add_argument(
        "--importance", choices=("splits", "gain", "permutation"), default="splits"
    )
    scoring = command(score, "model", "slots", "output")
    profiling = command(profile, "slots", "output")
    for reading in (training, blending, own, scoring, profiling):
        reading.add_argument(
            "--quarantine",
            help="folder for overlong CSV records, which otherwise stop the job",
        )
    command(importance, "files", "output")
    command(ingest, "files", "output")
    named = command(query, "data", "output")
    named.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="NAME",
        help="a query that 'catalogue' lists",
    )
    command(catalogue)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("slotcast").setLevel(logging.INFO)
    try:
        args.job(args)
    except FileNotFoundError as error:
        sys.exit(f"slotcast: {error}")
