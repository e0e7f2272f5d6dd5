"""Predicting missing °C daily means from °F, place and date with Spark ML.

A linear model is fitted on readings that have both temperatures, with a
random fifth held out to measure the mean absolute error. Features are the
°F value, the point (with a flag for a missing or unusable point) and the
day of the year as a sine and cosine pair, so the model sees the season
without a jump at new year.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.coordinates import valid_point
from cellcast.functions.dates import is_calendar_date

log = logging.getLogger(__name__)

#: Readings beyond this many °F, infinite ones included, count as this many.
MOST_F = 1000.0

FEATURES = ("_f", "_lat", "_lng", "_no_point", "_season_sin", "_season_cos")


def _known(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _features(readings: DataFrame) -> DataFrame:
    point = valid_point("lat", "lng")
    day = F.dayofyear(F.col("wthr_date").try_cast("date"))
    angle = day * F.lit(2 * math.pi / 365.25)
    return readings.withColumns(
        {
            "_f": F.greatest(F.lit(-MOST_F), F.least(F.lit(MOST_F), F.col("avg_tmpr_f"))),
            "_lat": F.when(point, F.col("lat")).otherwise(F.lit(0.0)),
            "_lng": F.when(point, F.col("lng")).otherwise(F.lit(0.0)),
            "_no_point": F.when(point, F.lit(0.0)).otherwise(F.lit(1.0)),
            "_season_sin": F.sin(angle),
            "_season_cos": F.cos(angle),
        }
    )


def impute_c(readings: DataFrame, holdout: float = 0.2, seed: int = 7) -> tuple[DataFrame, float]:
    """Predictions of °C for readings with a valid date and °F, and the held-out mean absolute error."""
    usable = _features(readings.where(is_calendar_date("wthr_date") & _known("avg_tmpr_f")))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_x")
    labelled = assembler.transform(usable.where(_known("avg_tmpr_c") & (F.abs("avg_tmpr_c") < float("inf"))))
    # Drawn by a hash of the reading: no rows are sorted to repeat the draw, and repeats stay on one side.
    draw = F.pmod(F.xxhash64(F.lit(seed), "wthr_date", "lat", "lng", "avg_tmpr_f", "avg_tmpr_c"), F.lit(1_000_000))
    held_out = draw < F.lit(int(holdout * 1_000_000))
    train, test = labelled.where(~held_out), labelled.where(held_out)
    model = LinearRegression(featuresCol="_x", labelCol="avg_tmpr_c", predictionCol="pred_c").fit(train)
    mae = RegressionEvaluator(labelCol="avg_tmpr_c", predictionCol="pred_c", metricName="mae").evaluate(
        model.transform(test)
    )
    log.info("temperature imputation: held-out mean absolute error %.4f", mae)
    predicted = model.transform(assembler.transform(usable))
    return predicted.select("wthr_date", "lat", "lng", "avg_tmpr_f", "avg_tmpr_c", "pred_c"), mae
