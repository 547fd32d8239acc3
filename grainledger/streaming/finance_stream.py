"""Cash and debt alerts from valuations as they stream in.

An alert is a longest run of a company's steps that all meet one condition, so a late row can split, join or extend earlier alerts. The state holds the
steps of each company (a game has a few hundred), and every company that a micro-batch touches sends all of its alerts again under the next ``version``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from grainledger.operators.finance import CASH_RESERVE, with_cash_position, with_debt_target
from grainledger.streaming.sales_stream import latest_version

STEP_COLUMNS = ["sim_round", "sim_step", "cash_cents", "debt_cents", "low_cash", "high_debt"]
ALERT_RUNS_SCHEMA = ("company_code string, alert string, opened_round bigint, opened_step bigint, closed_round bigint, closed_step bigint, "
                     "steps bigint, worst_cents bigint, version bigint")

FINANCE_ALERTS_SQL = """
WITH v AS (
    SELECT DISTINCT *, coalesce(bank_loan, 0) + coalesce(accounts_payable, 0) - coalesce(bank_cash_account, 0) - coalesce(accounts_receivable, 0) AS net_debt
    FROM company_valuations),
c AS (
    SELECT company_code, sim_round, sim_step, 'LOW_CASH' AS alert, bank_cash_account < 500000 AS hit, bank_cash_account AS amount FROM v
    UNION ALL
    SELECT company_code, sim_round, sim_step, 'HIGH_DEBT', net_debt > CASE credit_rating WHEN 'AAA+' THEN 1000000 WHEN 'AA+' THEN 2000000 WHEN 'A' THEN 5000000
        WHEN 'BBB' THEN 8000000 WHEN 'B' THEN 14000000 ELSE 5000000 END, -net_debt FROM v),
r AS (
    SELECT *, count(*) FILTER (NOT hit) OVER w AS run, lead(sim_round) OVER w AS next_round, lead(sim_step) OVER w AS next_step
    FROM c WINDOW w AS (PARTITION BY company_code, alert ORDER BY sim_round, sim_step))
SELECT company_code, alert, min((sim_round, sim_step))[1] AS opened_round, min((sim_round, sim_step))[2] AS opened_step,
    arg_max(coalesce(next_round, -1), (sim_round, sim_step)) AS closed_round, arg_max(coalesce(next_step, -1), (sim_round, sim_step)) AS closed_step,
    count(*) AS steps, CASE alert WHEN 'LOW_CASH' THEN min(amount) ELSE -min(amount) END AS worst
FROM r WHERE hit GROUP BY company_code, alert, run
"""
FINANCE_ALERTS_SQL = f"SELECT * REPLACE (nullif(closed_round, -1) AS closed_round, nullif(closed_step, -1) AS closed_step) FROM ({FINANCE_ALERTS_SQL})"


def alert_runs(steps: pd.DataFrame) -> pd.DataFrame:
    """The alerts of one company from its steps in order of time."""
    found = []
    for alert, condition, amount, worst in (("LOW_CASH", "low_cash", "cash_cents", "min"), ("HIGH_DEBT", "high_debt", "debt_cents", "max")):
        for _, run in steps[steps[condition]].groupby((~steps[condition]).cumsum()):
            after = steps.iloc[run.index[-1] + 1: run.index[-1] + 2]
            found.append((alert, *run.iloc[0][["sim_round", "sim_step"]], *(after.iloc[0][["sim_round", "sim_step"]] if len(after) else (None, None)),
                          len(run), run[amount].agg(worst)))
    # A company without alerts sends an empty one, which replaces those of its earlier versions.
    return pd.DataFrame(found or [(None,) * 7], columns=["alert", "opened_round", "opened_step", "closed_round", "closed_step", "steps", "worst_cents"])


def finance_alerts(stream: DataFrame) -> DataFrame:
    """All alerts of every company that a micro-batch touches: low cash, and net debt above what the rating allows."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        version, known = (state.get[0] + 1, [pd.DataFrame(list(state.get[1]), columns=STEP_COLUMNS)]) if state.exists else (0, [])
        steps = pd.concat([*known, *(batch[STEP_COLUMNS] for batch in batches)], ignore_index=True).drop_duplicates(
            ["sim_round", "sim_step"]).sort_values(["sim_round", "sim_step"]).reset_index(drop=True)
        state.update((version, [tuple(row) for row in steps.astype(object).itertuples(index=False)]))
        alerts = alert_runs(steps).assign(version=version)
        alerts.insert(0, "company_code", key[0])
        yield alerts

    cents = lambda amount: (F.col(amount) * 100).cast("bigint")
    steps = with_debt_target(with_cash_position(stream)).select(
        "company_code", "sim_round", "sim_step", cents("cash").alias("cash_cents"), cents("net_debt").alias("debt_cents"),
        (F.col("cash") < CASH_RESERVE).alias("low_cash"), (F.col("net_debt") > F.col("target_net_debt")).alias("high_debt"))
    kept = ("version bigint, steps array<struct<sim_round: bigint, sim_step: bigint, cash_cents: bigint, debt_cents: bigint, "
            "low_cash: boolean, high_debt: boolean>>")
    return steps.groupBy("company_code").applyInPandasWithState(update, ALERT_RUNS_SCHEMA, kept, "append", GroupStateTimeout.NoTimeout)


def current_alerts(alerts: DataFrame) -> DataFrame:
    """The alerts as they stand, from all alerts sent so far; one that is still open has no closing step."""
    worst = (F.col("worst_cents").cast("decimal(28,0)") / 100).cast("decimal(28,2)")
    return latest_version(alerts).where("alert is not null").withColumn("worst", worst).drop("worst_cents", "version")
