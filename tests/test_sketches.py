"""Approximate distinct counts and percentiles stay inside their stated error bounds."""

from __future__ import annotations

import os
from collections import defaultdict

from statlake.plans import efficiency
from statlake.sources.tables import read_table


def test_approx_players_within_five_percent_of_exact(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    approx = {(r.teamID, r.yearID): r.players for r in efficiency.approx_players_per_team_year(spark, root).collect()}
    exact = defaultdict(set)
    for r in read_table(spark, root, "batting").select("teamID", "yearID", "playerID").collect():
        if r.playerID is not None:
            exact[(r.teamID, r.yearID)].add(r.playerID)
    assert set(approx) == set(exact)
    for key, players in exact.items():
        assert approx[key] >= 1
        assert abs(approx[key] - len(players)) <= 0.05 * len(players), key


def test_approx_percentiles_are_values_with_ranks_near_the_quantile(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {r.yearID: r for r in efficiency.approx_salary_percentiles(spark, root).collect()}
    values = defaultdict(list)
    for r in read_table(spark, root, "salaries").select("yearID", "salary").collect():
        if r.yearID is not None and r.salary is not None:
            values[r.yearID].append(r.salary)
    assert set(got) == set(values)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[year]
        assert row.n == n and row.p50 <= row.p90
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (year, q)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (year, q)
