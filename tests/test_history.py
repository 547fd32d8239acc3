"""Advice and forecasts over past rounds, against the plain operators run on the tables as they stood then."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from grainledger.operators import demand, sales
from grainledger.sources.tables import read_table
from tests.rows import sale, table


def test_forecasts_beat_repeating_the_last_round_and_ignore_the_checked_round(spark, tables_root):
    lines = sales.current_sales_lines(read_table(spark, os.path.join(tables_root, "sf0.01"), "sales_records"))
    histories = demand.demand_histories(lines).cache()
    checks = demand.demand_model(histories).where(F.col("actual").isNotNull())
    naive = histories.select("company_code", "material_number", F.try_element_at("quantities", F.lit(-2)).alias("naive"))
    error, plain = checks.join(naive, ["company_code", "material_number"]).agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("naive") - F.col("actual")))).first()
    assert error <= plain

    n = F.size("quantities")
    changed = histories.withColumn("quantities", F.concat(F.slice("quantities", F.lit(1), n - 1), F.array(F.lit(10**6).cast("bigint"))))
    key = ["company_code", "material_number", "sim_round", "forecast"]
    again = demand.demand_model(changed).where(F.col("actual").isNotNull())
    assert sorted(map(tuple, again.select(*key).collect())) == sorted(map(tuple, checks.select(*key).collect()))


def test_demand_of_a_first_round_has_no_check_and_a_finished_game_no_forecast(spark):
    rows = [sale("1", "M1", 10, 1, 1), sale("2", "M1", -4, 1, 1, company="K2") | {"sim_round": 8}]
    found = demand.demand_model(demand.demand_histories(table(spark, "sales_records", rows))).collect()
    assert [tuple(r) for r in found] == [("K1", "M1", 2, 10.0, None)]
