"""Calibration of predicted probabilities to observed hit rates using isotonic regression."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.operators.evaluation import probability_bin

_SCHEMA = "liability_id int, prob_percent int, settled long, correct long, calibrated_prob double"


def calibration_curves(settled_predictions: DataFrame) -> DataFrame:
    """Fit a non-decreasing curve per tier to the hit rates of 1% probability bins.

    Matches are pre-aggregated to at most 101 bins per tier, so the pool adjacent violators
    algorithm runs only on those bins.
    """

    def pool_adjacent_violators(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("prob_percent")
        pools: list[tuple[int, int, int]] = []
        for correct, settled in zip(bins["correct"].tolist(), bins["settled"].tolist()):
            num_bins = 1
            while pools and pools[-1][0] * settled > correct * pools[-1][1]:
                correct, settled, num_bins = map(
                    sum, zip(pools.pop(), (correct, settled, num_bins))
                )
            pools.append((correct, settled, num_bins))
        rates = [
            correct / settled
            for correct, settled, num_bins in pools
            for _ in range(num_bins)
        ]
        return bins.assign(calibrated_prob=rates)

    percent = probability_bin(F.col("max_prob"), 100).alias("prob_percent")
    bin_counts = settled_predictions.groupBy("liability_id", percent).agg(
        F.count("*").alias("settled"), F.sum("prediction_is_correct").alias("correct")
    )
    return bin_counts.groupBy("liability_id").applyInPandas(
        pool_adjacent_violators, _SCHEMA
    )
