"""The command line: one sub-command per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from daybeam.config import RULES
from daybeam.models.boosting import BoostingParams
from daybeam.models.ensemble import Ensemble, EnsembleParams, fit_bagged
from daybeam.models.search import SearchParams
from daybeam.plans import daily, forecast, ingest, maintenance, release, tuning
from daybeam.plans.run import Run
from daybeam.queries.catalog import QUERIES
from daybeam.queries.snapshot import AS_OF, STORE_SETTING
from daybeam.session import build_session
from daybeam.sources.site import Site
from daybeam.sources.weather_service import get_configured_service
from daybeam.streaming import errors, incremental, meters, weather
from daybeam.streaming.feed import Feed

Args = argparse.Namespace

STREAMS = {
    "ingest": weather.start_ingest,
    "latest-weather": weather.start_latest_weather,
    "hourly-output": meters.start_hourly_output,
    "last-readings": meters.start_last_readings,
    "forecast-errors": errors.start_forecast_errors,
}

MODEL_OPTIONS = {
    "members": int,
    "rounds": int,
    "depth": int,
    "learning_rate": float,
    "min_data_in_leaf": int,
    "feature_share": float,
    "subsample": float,
    "loss_function": str,
    "tasks": int,
}


def _build_run(args: Args) -> Run:
    rules = replace(
        RULES,
        uplift=args.uplift,
        leading_gap=args.leading_gap,
        zero_unrated=not args.keep_unrated,
    )
    return Run(Site(build_session(), args.data, args.store), args.as_of, rules)


def _apply_settings(
    params: EnsembleParams, settings: Mapping[str, object]
) -> EnsembleParams:
    given = {name: value for name, value in settings.items() if value is not None}
    members = given.pop("members", params.members)
    return replace(params, members=members, boosting=replace(params.boosting, **given))


def _resolve_ensemble_params(args: Args) -> EnsembleParams:
    """The released settings, overridden by those of a study, and those by single options."""
    site = _build_run(args).site
    params = release.load_released_params(site)
    if args.study is not None:
        tuned = tuning.get_tuned_params(
            site.tuning_trials.read(), args.study, params.boosting
        )
        params = replace(params, boosting=tuned)
    return _apply_settings(
        params, {name: getattr(args, name) for name in MODEL_OPTIONS}
    )


def _write_or_show(result: DataFrame, args: Args) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=60)


def _daily(args: Args) -> None:
    """Store the day's weather and publish the forecast; repeat the command to resume a run."""
    run = _build_run(args)
    service = get_configured_service(run.site.spark, run.as_of)
    if args.landing and "forecast" in args.stages:
        daily.run_daily(run, set(args.stages) - {"forecast"}, service=service)
        run = incremental.run_incremental_merge(Feed(run, args.landing))
    daily.run_daily(
        run, args.stages, _resolve_ensemble_params(args), service, args.keep_model
    )


def _download(args: Args) -> None:
    """Land the weather of the stations that have none for the day yet, without storing it."""
    run = _build_run(args)
    service = get_configured_service(run.site.spark, run.as_of)
    if service is None:
        raise SystemExit("set spark.daybeam.weather.url to the weather service")
    answers = ingest.download_weather(run, service, args.retry_failed)
    answers.groupBy("status").count().show()


def _fit(args: Args) -> None:
    """Fit the ensemble and save it; repeat the command to resume a fit."""
    run = _build_run(args)
    params = _resolve_ensemble_params(args)
    if args.test_days:
        release.fit_and_test(run, params, args.model, args.test_days, args.at_most)
        run.site.model_tests.read().show(truncate=False)
    elif (rows := run.fitting_rows()).isEmpty():
        raise SystemExit("there are no rows to fit on")
    else:
        fit_bagged(rows, params, args.model, args.at_most)


def _release(args: Args) -> None:
    """Backtest candidate settings, and release the best if it beats the published forecast."""
    base = _resolve_ensemble_params(args)
    candidates = {
        name: _apply_settings(base, own) for name, own in args.candidates.items()
    }
    _write_or_show(
        release.release_best(_build_run(args), candidates, args.run_dates), args
    )


def _actuals(args: Args) -> None:
    """Extract a year of hourly output; a meter database adds the readings up itself."""
    _write_or_show(_build_run(args).actuals(), args)


def _backtest(args: Args) -> None:
    """Replay the forecast on past days with only what was known then."""
    _write_or_show(
        forecast.backtest(
            _build_run(args), args.run_dates, _resolve_ensemble_params(args)
        ),
        args,
    )


def _tune(args: Args) -> None:
    """Start or continue a search for boosting settings."""
    run = _build_run(args)
    base = BoostingParams(rounds=args.rounds)
    search = SearchParams(
        args.trials, args.seconds, adaptive=not args.random, base=base
    )
    _write_or_show(tuning.tune(run, run.site.tuning_trials, args.study, search), args)


def _roll(args: Args) -> None:
    """Bring the stored training set up to the run, and report the changes."""
    _write_or_show(maintenance.roll_training_set(_build_run(args)), args)


def _backfill(args: Args) -> None:
    """Store the scoring set of every day from a first one up to the run."""
    maintenance.backfill_scoring_sets(_build_run(args), args.first_run)


def _compact(args: Args) -> None:
    """Rewrite the weather history without expired loads and reruns; list the folders it frees."""
    run = _build_run(args)
    maintenance.compact_weather_history(run)
    for folder in run.site.weather_history.superseded_folders():
        print(folder)


def _export(args: Args) -> None:
    """Write the hourly actuals as files ordered by station and time."""
    maintenance.export_station_series(_build_run(args), args.folder)


def _stream(args: Args) -> None:
    """Keep a table current from the files that land."""
    STREAMS[args.job](
        Feed(_build_run(args), args.landing, args.every)
    ).awaitTermination()


def _score(args: Args) -> None:
    """Predict with a saved ensemble whenever a weather response lands."""
    feed = Feed(_build_run(args), args.landing, args.every)
    weather.start_scoring(
        feed, Ensemble.load(feed.run.site.spark, args.model)
    ).awaitTermination()


def _query(args: Args) -> None:
    """Run a named query. It changes neither the inputs nor the store."""
    spark, query = build_session(), QUERIES[args.name]
    if args.store:
        spark.conf.set(STORE_SETTING, args.store)
    dated = args.as_of and "as_of" in inspect.signature(query).parameters
    _write_or_show(
        query(spark, args.data, args.as_of) if dated else query(spark, args.data), args
    )


def _list(args: Args) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    site, model, out, feed = (argparse.ArgumentParser(add_help=False) for _ in range(4))

    site.add_argument("--data", required=True, help="folder of the input tables")
    site.add_argument(
        "--store", required=True, help="folder for all that the jobs write"
    )
    site.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="run instant, in market time",
    )
    site.add_argument("--uplift", type=float, default=RULES.uplift)
    site.add_argument(
        "--leading-gap", choices=("cap", "zero"), default=RULES.leading_gap
    )
    site.add_argument(
        "--keep-unrated",
        action="store_true",
        help="do not zero stations that lack a capacity",
    )

    model.add_argument(
        "--study", type=int, help="take the settings of this search's best trial"
    )
    for name, kind in MODEL_OPTIONS.items():
        model.add_argument(f"--{name.replace('_', '-')}", type=kind)

    out.add_argument(
        "--out", help="new folder for the result; without it the first rows are shown"
    )

    feed.add_argument(
        "--landing", required=True, help="folder with one sub-folder per input table"
    )
    feed.add_argument(
        "--every", help='such as "1 minute"; without it the job ends when caught up'
    )
    return {"site": site, "model": model, "out": out, "feed": feed}


def build_parser() -> argparse.ArgumentParser:
    """The parser of all sub-commands; each sets `handler` to the function that runs it."""
    parser = argparse.ArgumentParser(prog="daybeam")
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = _build_parent_parsers()

    def command(
        handler: Callable[[Args], None], *options: str
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        parents = [shared[option] for option in options]
        added = commands.add_parser(name, parents=parents, help=handler.__doc__)
        added.set_defaults(handler=handler)
        return added

    run = command(_daily, "site", "model")
    run.add_argument("--stages", nargs="+", choices=daily.STAGES, default=daily.STAGES)
    run.add_argument(
        "--landing", help="work incrementally, from the readings that land here"
    )
    run.add_argument(
        "--keep-model", action="store_true", help="save members as they are fitted"
    )

    fit = command(_fit, "site", "model")
    fit.add_argument("model", help="folder for the ensemble")
    fit.add_argument(
        "--at-most", type=int, help="stop after fitting this many more members"
    )
    fit.add_argument(
        "--test-days", type=int, help="hold out the last days and record their error"
    )

    contest = command(_release, "site", "model", "out")
    contest.add_argument(
        "candidates", type=json.loads, help='such as {"deep": {"depth": 12}}'
    )
    contest.add_argument("run_dates", nargs="+", type=date.fromisoformat)

    command(_actuals, "site", "out")
    command(_backtest, "site", "model", "out").add_argument(
        "run_dates", nargs="+", type=date.fromisoformat
    )

    download = command(_download, "site")
    download.add_argument(
        "--retry-failed", action="store_true", help="ask again after failures"
    )

    tune = command(_tune, "site", "out")
    tune.add_argument("study", type=int)
    tune.add_argument("--trials", type=int, default=SearchParams.trials)
    tune.add_argument("--seconds", type=float, default=SearchParams.seconds)
    tune.add_argument("--rounds", type=int, default=BoostingParams.rounds)
    tune.add_argument(
        "--random", action="store_true", help="ignore the scores logged so far"
    )

    command(_roll, "site", "out")
    command(_backfill, "site").add_argument("first_run", type=date.fromisoformat)
    command(_compact, "site")
    command(_export, "site").add_argument("folder")
    command(_stream, "site", "feed").add_argument("job", choices=STREAMS)
    command(_score, "site", "feed").add_argument(
        "model", help="folder of a saved ensemble"
    )

    query = command(_query, "out")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument("--store", help="also read what the jobs appended to this store")
    query.add_argument(
        "--as-of", type=datetime.fromisoformat, help=f"run instant (else {AS_OF})"
    )
    command(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the sub-command given in `argv`, or on the command line."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybeam").setLevel(logging.INFO)
    args.handler(args)
