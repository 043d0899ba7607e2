"""Merges, refreshes, backfills and compaction are idempotent and change only the intended rows."""

from dataclasses import replace
from datetime import date, timedelta

from daybeam.plans import maintenance
from daybeam.plans.merges import upsert_latest
from daybeam.plans.run import Run
from daybeam.schemas import WEATHER
from daybeam.sources.site import Site
from tests.builders import NOW, at, make_df, collect_sorted_rows, make_run, weather
from tests.compare import assert_same_rows


def test_upsert_updates_row_only_for_strictly_newer_load(spark, tmp_path):
    table = make_run(spark, tmp_path).site.keyed("latest_weather")

    def upsert_batch(batch_id, temp, **load_days):
        rows = [
            weather(gtp, "2024-03-31", f"2024-03-{day}", temp=temp)
            for gtp, day in load_days.items()
        ]
        upsert_latest(
            table, make_df(spark, WEATHER, rows), batch_id, "loadtime", break_ties=False
        )
        return {
            row.gtp: (row.temp, row.action)
            for row in table.read_with_actions(batch_id).collect()
        }

    upsert_batch("stored", 1.0, older=28, same=28, newer=28, absent=28)
    incoming = {"older": 27, "same": 28, "newer": 29, "unknown": 27}
    merged = upsert_batch("incoming", 2.0, **incoming)
    assert merged == {
        "older": (1, "kept"),
        "same": (1, "kept"),
        "newer": (2, "updated"),
        "absent": (1, "kept"),
        "unknown": (2, "inserted"),
    }
    assert upsert_batch("again", 2.0, **incoming) == {
        gtp: (merged[gtp][0], "kept") for gtp in merged
    }


def test_incremental_training_set_refresh_matches_full_rebuild(
    spark, odd_dir, tmp_path
):
    run = Run(Site(spark, odd_dir, str(tmp_path)), NOW)
    maintenance.roll_training_set(run.replay(NOW - timedelta(days=1)))
    actions = {
        action
        for (action,) in collect_sorted_rows(
            maintenance.roll_training_set(run), "action"
        )
    }

    assert actions == {"inserted", "updated", "deleted"}
    assert_same_rows(run.site.keyed("training_set").read(), run.training_set())
    assert maintenance.roll_training_set(run).count() == 0


def test_backfill_overwrites_only_requested_run_dates(spark, tmp_path):
    def make_weather_row(gtp, temp):
        return weather(gtp, "2024-03-31 00:00", "2024-03-28 08:00", temp=temp)

    run = make_run(
        spark,
        tmp_path,
        weather_history=[make_weather_row("A", 1.0), make_weather_row("B", 1.0)],
    )
    maintenance.backfill_scoring_sets(run, date(2024, 3, 1))
    corrected_df = make_df(spark, WEATHER, [make_weather_row("A", 2.0)])
    run.site.weather_history.rewrite(lambda existing_df: corrected_df, "corrected")
    maintenance.backfill_scoring_sets(
        replace(run, as_of=at("2024-03-29 10:00")), date(2024, 3, 29)
    )

    stored_rows = collect_sorted_rows(
        run.site.keyed("scoring_sets").read(), "run_date", "gtp", "temp"
    )
    assert [(run_date.day, *rest) for run_date, *rest in stored_rows] == [
        (28, "A", 1),
        (28, "B", 1),
        (29, "A", 2),
        (30, "A", 1),
        (30, "B", 1),
    ]


def test_compaction_preserves_latest_weather_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    run = Run(Site(spark, odd_dir, str(tmp_path)), NOW)
    original_df = run.site.weather_history.read()
    latest_df = run.latest_weather()
    maintenance.compact_weather_history(run)
    compacted_df = run.site.weather_history.read()
    maintenance.compact_weather_history(run)

    assert compacted_df.count() < original_df.count()
    assert_same_rows(run.latest_weather(), latest_df)
    assert_same_rows(run.site.weather_history.read(), compacted_df)
