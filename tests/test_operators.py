"""Compare each operator with a plain Python reference implementation on random, skewed data."""

import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from ringvault.operators import skew
from ringvault.operators.changes import changed_rows
from ringvault.operators.components import component_roots
from ringvault.operators.joins import with_match_flag, skew_aware_join
from ringvault.operators.ordered import prefix_sum_before, asof_join
from ringvault.operators.quantiles import exact_quantiles
from ringvault.operators.runs import find_value_runs
from ringvault.operators.spans import count_open_intervals_per_day
from tests.compare import sort_rows, collect_rows


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def frame(spark):
    def create_df(rows, columns):
        table = pa.table(list(map(list, zip(*rows, strict=True))), columns.split())
        schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        return spark.createDataFrame(table, schema).repartition(3)

    return create_df


@pytest.fixture(
    params=[1, 100, 10**9], ids=["all keys hot", "one key hot", "no key hot"]
)
def hot_key_rows(request, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", request.param)


def random_skewed_key(rng, num_keys=6):
    return max(0, rng.randrange(-num_keys, num_keys))


def random_timestamp(rng):
    offset = timedelta(
        days=rng.randrange(0, 120, 3), seconds=rng.choice([0, 0, 1, 86_399])
    )
    return (
        datetime(2016, 10, 1) + offset + timedelta(microseconds=rng.choice([0, 0, 5]))
    )


def simulate_sequential_loads(incoming_rows):
    latest_payloads = defaultdict(set)
    stored_rows = []
    for (key, _), rows in groupby(
        sort_rows(set(incoming_rows)), key=lambda row: row[:2]
    ):
        new_rows = [row for row in rows if row[2] not in latest_payloads[key]]
        latest_payloads[key] = {row[2] for row in new_rows} or latest_payloads[key]
        stored_rows += new_rows
    return stored_rows


@pytest.mark.usefixtures("hot_key_rows")
def test_changed_rows_compares_with_all_payloads_of_latest_load_with_inserts(frame):
    # Each case maps a key's incoming payloads, load by load, to the expected inserts.
    cases = {
        "A A": "A -",
        "A B A": "A B A",
        "AB A": "AB -",
        "A AB AB": "A B A",
        "A - A": "A - -",
        "AB A B C B": "AB - - C B",
    }

    def build_rows(histories):
        return [
            (key, date(year, 1, 1), value)
            for key, loads in enumerate(histories)
            for year, load in enumerate(loads.split(), 2013)
            for value in load.strip("-")
        ]

    incoming_df = frame(build_rows(cases), "key load_date value")
    assert collect_rows(changed_rows(incoming_df, ["key"], ["value"])) == build_rows(
        cases.values()
    )


@pytest.mark.usefixtures("hot_key_rows")
@pytest.mark.parametrize("loads_stored_before", [0, 30])
def test_changed_rows_in_one_pass_matches_sequential_loads(
    frame, draw, loads_stored_before
):
    load_dates = [date(2013 + year, 1, 1) for year in range(70)]
    rows = [
        (
            random_skewed_key(draw, 30),
            draw.choice(load_dates),
            draw.choice([None, *"abc"]),
            draw.randrange(2),
        )
        for _ in range(1500)
    ]
    columns = "key load_date value time"
    cutoff = load_dates[loads_stored_before]
    expected = simulate_sequential_loads(rows)
    history_df = frame(expected, columns).where(f"load_date < DATE '{cutoff}'")
    incoming_df = frame([row for row in rows if row[1] >= cutoff], columns)
    changed_df = changed_rows(incoming_df, ["key"], ["value"], history_df)
    assert collect_rows(changed_df) == [row for row in expected if row[1] >= cutoff]


def test_joins_match_null_keys(frame):
    left_df = frame([(None, 1), (1, None), (1, 1)], "a b")
    right_df = frame([(None, 1, "x"), (2, 2, "y")], "a b value")
    assert collect_rows(skew_aware_join(left_df, right_df, ["a", "b"])) == [
        (None, 1, "x")
    ]
    flagged_df = with_match_flag(left_df, right_df.drop("value"), "found")
    assert collect_rows(flagged_df) == [
        (None, 1, True),
        (1, None, False),
        (1, 1, False),
    ]


def test_joins_reject_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        skew_aware_join(spark.range(1), spark.range(1).selectExpr("int(id)"), ["id"])


def test_asof_join(frame, draw):
    events = {(random_skewed_key(draw), random_timestamp(draw)) for _ in range(300)}
    changes = {
        (random_skewed_key(draw), random_timestamp(draw)): draw.randrange(99)
        for _ in range(15)
    }

    def get_value_as_of(key, ts):
        prior_changes = [
            change for change in changes if change[0] == key and change[1] <= ts
        ]
        return changes[max(prior_changes)] if prior_changes else None

    history_df = frame(
        [(*change, value) for change, value in changes.items()], "key at value"
    )
    actual_df = asof_join(frame(events, "key at"), history_df, ["key"], "at", "value")
    assert collect_rows(actual_df) == sort_rows(
        (*event, get_value_as_of(*event)) for event in events
    )


def test_prefix_sum_before(frame, draw):
    def random_second():
        return draw.randrange(8) * 2**20 + draw.choice([-1, 0, 1])

    points = [
        (random_skewed_key(draw), random_second(), draw.choice([None, -3, 5]))
        for _ in range(200)
    ]
    probes = [(random_skewed_key(draw, 8), random_second()) for _ in range(100)]
    actual_df = prefix_sum_before(
        frame(probes, "key at"), frame(points, "key at n"), ["key"], "at", "n"
    )
    assert collect_rows(actual_df) == sort_rows(
        (
            key,
            ts,
            sum(
                n or 0
                for point_key, point_ts, n in points
                if point_key == key and point_ts < ts
            ),
        )
        for key, ts in probes
    )


def test_exact_quantiles(frame, draw):
    rows = [
        (random_skewed_key(draw), draw.randrange(-9, 40) * 2**22) for _ in range(300)
    ]
    rows += [(7, 3), (7, None), (8, None)]
    fractions = {"lowest": 0.0, "median": 0.5, "p90": 0.9, "highest": 1.0}
    actual = collect_rows(
        exact_quantiles(frame(rows, "key n"), ["key"], "n", fractions)
    )
    assert [key for key, *_ in actual] == [0, 1, 2, 3, 4, 5, 7]
    for key, *quantiles in actual:
        values = [n for row_key, n in rows if row_key == key and n is not None]
        assert quantiles == pytest.approx(np.quantile(values, list(fractions.values())))


def test_value_runs_across_months(frame, draw):
    points = {
        (random_skewed_key(draw), random_timestamp(draw)): draw.choice("aaaab")
        for _ in range(200)
    }
    rows = sorted((*point, value) for point, value in points.items())
    expected = []
    for key, series in groupby(rows, key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(series, key=lambda row: row[2])]
        for version, (run, next_run) in enumerate(pairwise([*runs, None]), 1):
            expected.append(
                (
                    key,
                    version,
                    run[0][2],
                    run[0][1],
                    next_run and next_run[0][1],
                    len(run),
                )
            )
    assert (
        collect_rows(
            find_value_runs(frame(rows, "key at value"), ["key"], "at", "value")
        )
        == expected
    )


def test_count_open_intervals_per_day(frame, draw):
    intervals = [
        (
            random_skewed_key(draw),
            *sorted([random_timestamp(draw), random_timestamp(draw)]),
        )
        for _ in range(150)
    ]
    intervals += [
        (key, start, draw.choice([None, start])) for key, start, _ in intervals[:20]
    ]

    def summarize_day(key, day):
        starts = [start for row_key, start, _ in intervals if row_key == key]
        ends = [end for row_key, _, end in intervals if row_key == key and end]
        opened, closed = (
            [ts for ts in endpoints if ts.date() == day] for endpoints in (starts, ends)
        )
        timestamps = sorted([datetime.combine(day, time.min), *opened, *closed])
        open_counts = [
            sum(s <= ts for s in starts) - sum(e <= ts for e in ends)
            for ts in timestamps
        ]
        return key, day, len(opened), len(closed), open_counts[-1], max(open_counts)

    key_days = {
        (key, ts.date()) for key, *endpoints in intervals for ts in endpoints if ts
    }
    actual_df = count_open_intervals_per_day(
        frame(intervals, "key since until"), ["key"], "since", "until"
    )
    assert collect_rows(actual_df) == sort_rows(
        summarize_day(*key_day) for key_day in key_days
    )


def test_connected_components_of_chain_star_and_ring_graphs(frame, draw):
    nodes = draw.sample(range(-500, 500), 330)
    chain = nodes[:200]
    star = nodes[200:320]
    ring = nodes[320:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    ]
    assert collect_rows(component_roots(frame(edges, "a b"), "a", "b")) == sorted(
        expected
    )
