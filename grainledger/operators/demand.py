"""Product demand: each company's next round forecast from its own rounds, weighted as the history of all companies
shows to be best."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainledger.operators.inventory import LAST_ROUND

# Weights tried for the last round's quantity; the mean of all rounds so far has the rest.
LAST_ROUND_WEIGHTS = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]


def demand_histories(lines: DataFrame) -> DataFrame:
    """Per company and material: the quantity sold in each round from the company's first to its last (0 without
    lines), ``last_round``, and ``since``, the first round in which the material sold."""
    company = Window.partitionBy("company_code")
    sold = (lines.where(F.col("material_number").isNotNull()).groupBy("company_code", "material_number", "sim_round")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"))
            .withColumn("first_round", F.min("sim_round").over(company)).withColumn("last_round", F.max("sim_round").over(company)))
    by_round = F.map_from_entries(F.collect_list(F.struct("sim_round", "quantity")))
    return (sold.groupBy("company_code", "material_number", "first_round", "last_round")
            .agg(by_round.alias("_sold"), F.min("sim_round").alias("since"))
            .select("company_code", "material_number", "last_round", "since",
                    F.transform(F.sequence("first_round", "last_round"),
                                lambda r: F.coalesce(F.try_element_at("_sold", r), F.lit(0))).alias("quantities")))


def expected_quantity(rounds: Column, weight: Column | float) -> Column:
    """The quantity expected in the round after ``rounds``: never below 0."""
    weight = weight if isinstance(weight, Column) else F.lit(weight)
    mean = F.aggregate(rounds, F.lit(0.0), lambda total, q: total + q) / F.size(rounds)
    return F.greatest(F.lit(0.0), weight * F.element_at(rounds, -1) + (F.lit(1.0) - weight) * mean)


def fit_last_round_weight(histories: DataFrame, hold_out_last: bool) -> float:
    """The weight with the smallest summed error over every past round of every company, each forecast from the rounds
    before it. With ``hold_out_last``, no company's last round is used. Without any past round to learn from: 0."""
    known = F.size("quantities") - (1 if hold_out_last else 0)
    rounds = (histories.where(known >= 2).select("quantities", F.explode(F.sequence(F.lit(1), known - 1)).alias("_n"))
              .select(F.slice("quantities", F.lit(1), F.col("_n")).alias("_before"), F.element_at("quantities", F.col("_n") + 1).alias("_next")))
    errors = rounds.agg(*[F.sum(F.abs(expected_quantity(F.col("_before"), w) - F.col("_next"))).alias(str(i))
                          for i, w in enumerate(LAST_ROUND_WEIGHTS)]).first()
    return min(zip(errors, LAST_ROUND_WEIGHTS))[1] if errors[0] is not None else 0.0


def demand_model(histories: DataFrame) -> DataFrame:
    """Per company and material: the forecast of the company's last round, learned without any company's last round,
    beside the quantity sold, and the forecast of its next round, learned from all, unless the game is over."""
    check, future = (F.lit(fit_last_round_weight(histories, held_out)) for held_out in (True, False))
    before_last = F.slice("quantities", F.lit(1), F.greatest(F.size("quantities") - 1, F.lit(1)))
    checked = F.when(F.col("since") < F.col("last_round"), F.struct(
        F.col("last_round").alias("sim_round"), expected_quantity(before_last, check).alias("forecast"),
        F.element_at("quantities", -1).alias("actual")))
    coming = F.when(F.col("last_round") < LAST_ROUND, F.struct(
        (F.col("last_round") + 1).alias("sim_round"), expected_quantity(F.col("quantities"), future).alias("forecast"),
        F.lit(None).cast("bigint").alias("actual")))
    return (histories.select("company_code", "material_number", F.explode(F.array_compact(F.array(checked, coming))).alias("_f"))
            .select("company_code", "material_number", "_f.*"))
