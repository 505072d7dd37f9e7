"""Untagged spend is charged to the month's cost centers, to the cent."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from statlake.operators.costs import untagged_cost_allocation

MONTH = dt.date(2025, 3, 1)


def charges(spark, *lines):
    rows = [(f"l{i}", dt.date(2025, 3, 1 + i), Decimal(a), c) for i, (c, a) in enumerate(lines)]
    ledger = spark.createDataFrame(rows, "line_id string, date date, amount decimal(18,2), CostCenter string")
    found = untagged_cost_allocation(ledger).collect()
    assert {r.month for r in found} <= {MONTH}
    assert sum(r.charged for r in found) == sum(Decimal(a) for _, a in lines)
    return {r.cost_center: (str(r.direct), str(r.allocated)) for r in found}


@pytest.mark.parametrize("sign", ["", "-"])
def test_cents_left_over_go_to_the_greatest_loss_then_by_name(spark, sign):
    found = charges(spark, ("b", "1.00"), (" a ", "1.00"), ("c", "1.00"), (None, f"{sign}0.05"))
    assert found == {"a": ("1.00", f"{sign}0.02"), "b": ("1.00", f"{sign}0.02"), "c": ("1.00", f"{sign}0.01")}


def test_only_spend_above_zero_takes_a_share(spark):
    found = charges(spark, ("a", "3.00"), ("b", "-1.00"), ("c", "1.00"), ("c", "-1.00"), (" ", "10.00"))
    assert found == {"a": ("3.00", "10.00"), "b": ("-1.00", "0.00"), "c": ("0.00", "0.00")}


def test_nobody_can_take_untagged_spend(spark):
    assert charges(spark, ("a", "-2.00"), (None, "5.00")) == {"a": ("-2.00", "0.00"), None: ("5.00", "0.00")}
