"""Check that sliced windows match an unsliced window partitioned by key, regardless of slice boundaries."""

import random

import pytest

from cardsieve.operators import timeline
from cardsieve.operators.timeline import SLICE, Timeline
from tests.comparing import assert_same_rows, group_rows, collect_rows

KEY_WINDOW_SPEC = "PARTITION BY key ORDER BY at"


def _make_events(session):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", "warm", f"cold{n}"]),
            rng.randrange(150),
            n,
            rng.choice([None, 1, 5, -3]),
        )
        for n in range(600)
    ]
    events_df = session.createDataFrame(
        rows, "key string, at bigint, id int, value int"
    ).coalesce(1)
    return events_df.selectExpr("*", "at < 20 OR id % 40 = 0 AS is_rare")


@pytest.fixture(params=[3, 70, 10_000], ids="slices of {}".format)
def events(request, slicing):
    return _make_events(slicing(request.param))


def test_only_hot_keys_are_split_into_even_slices(slicing):
    slices = group_rows(
        collect_rows(Timeline.of(_make_events(slicing(30)), ["key"], "id").rows),
        "key",
        SLICE,
    )
    assert max(map(len, slices.values())) == 30
    assert {slice_id for key, slice_id in slices if key.startswith("cold")} == {-1}


@pytest.mark.parametrize(
    ("frame", "order"),
    [
        (timeline.ROWS_THROUGH_CURRENT, ["at", "id"]),
        (timeline.ROWS_BEFORE_CURRENT, ["at", "id"]),
        (timeline.RANGE_THROUGH_CURRENT, ["at"]),
        (timeline.RANGE_BEFORE_CURRENT, ["at"]),
    ],
)
def test_running_aggregates(events, frame, order):
    aggregations = {
        f"{agg_func}_so_far": (agg_func, "value") for agg_func in ("sum", "min", "max")
    }
    window = f"OVER (PARTITION BY key ORDER BY {', '.join(order)} {frame})"
    expected_df = events.selectExpr(
        "*",
        *(
            f"{agg_func}(value) {window} AS {alias}"
            for alias, (agg_func, _) in aggregations.items()
        ),
    )
    assert_same_rows(
        Timeline.of(events, ["key"], *order).running(frame, **aggregations).result(),
        collect_rows(expected_df),
    )


def test_trailing_sums(events):
    def build_unsliced_sum(expr, span):
        return f"coalesce(sum({expr}) OVER ({KEY_WINDOW_SPEC} RANGE BETWEEN {span - 1} PRECEDING AND CURRENT ROW), 0)"

    expected_df = events.selectExpr(
        "*",
        f"{build_unsliced_sum('1', 4)} AS near",
        f"{build_unsliced_sum('value', 60)} AS far",
    )
    sliced = Timeline.of(events, ["key"], "at").trailing_sums(
        near=("1", 4), far=("value", 60)
    )
    assert_same_rows(sliced.result(), collect_rows(expected_df))


def test_lookback_spans_slices_with_no_matching_rows(events):
    def build_latest_with_ties_exprs(window):
        seen_expr = (
            f"sort_array(collect_list(if(is_rare, at, NULL)) {window}, false) AS seen"
        )
        return seen_expr, "filter(seen, x -> x >= coalesce(get(seen, 2), 0)) AS latest"

    sliced = Timeline.of(events, ["key"], "at").with_lookback(3, "is_rare")
    seen_expr, latest_expr = build_latest_with_ties_exprs(
        sliced.window("at", frame=timeline.RANGE_BEFORE_CURRENT)
    )
    unsliced_seen_expr, _ = build_latest_with_ties_exprs(
        f"OVER ({KEY_WINDOW_SPEC} {timeline.RANGE_BEFORE_CURRENT})"
    )
    expected_df = events.selectExpr("*", unsliced_seen_expr).selectExpr(
        "id", latest_expr
    )
    assert_same_rows(
        sliced.select("*", seen_expr).result().selectExpr("id", latest_expr),
        collect_rows(expected_df),
    )
