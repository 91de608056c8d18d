"""Tests for distributed ranks, medians and connected components against plain Python results."""

import random
import statistics

import pytest

from afterbell.operators.completeness import missing_summary, concat_summary_lines
from afterbell.operators.components import find_connected_components
from tests.builders import make_df, values

COLUMNS = {"team": "int", "name": "string", "value": "double"}


@pytest.fixture(scope="module")
def entries():
    rng = random.Random(3)

    def sample_value():
        return rng.choice(
            [1.0, 1.0, 0.0, -1e300, 1e300, round(rng.gauss(1, 0.2), 2), rng.random()]
        )

    teams = [team for team in (1, 2, 3, 4, 9, 10, 300, 301) for _ in range(team)]
    return [
        {"team": team, "name": f"n{i}", "value": sample_value()}
        for i, team in enumerate(teams)
    ]


def team_values(entries, team):
    return [entry["value"] for entry in entries if entry["team"] == team]


def test_summary_lines_list_all_missing_stocks_in_order(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    missing = session.range(10).selectExpr(
        "current_date() AS trade_date",
        "IF(id < 7, 'bars', 'indicators') AS table_name",
        "string(id * 3 % 10) AS missing_stock_id",
    )
    summary = missing_summary(missing, codes_per_line=3)
    assert values(summary, "line", "line_no") == [
        ("bars misses 0,2,3", 1),
        ("bars misses 5,6,8", 2),
        ("bars misses 9", 3),
        ("indicators misses 1,4,7", 1),
    ]
    assert (
        values(concat_summary_lines(summary), "line")[0] == "bars misses 0,2,3,5,6,8,9"
    )


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = list(zip(chain, chain[1:])) + [(500, leaf) for leaf in range(100, 400)]
    edges += [(700, 701), (701, 700), (800, 800)]
    edges_df = make_df(
        spark, {"a": "int", "b": "int"}, [{"a": a, "b": b} for a, b in edges]
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
    assert values(find_connected_components(edges_df), "node", "root") == sorted(
        (expected | {701: 700}).items()
    )
