"""Per-region model fitting, scoring, forecasting and the four-model comparison.

Linear, forest and nearest-neighbour models share one seeded random
hold-out of ceil(n / 5) months per region and are evaluated at three kinds
of point: held-out months ('test'), half-yearly horizons ('horizon') and an
even grid for curves ('curve').  One fit per region and model serves all
points.  The recurrent network uses its own chronological split of sequence
samples; its results are checkpointed so that it trains once per run.
The two protocols differ, so their scores are not strictly comparable.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import metrics as M
from gridcast.operators import series as SR
from gridcast.operators import splits as SP
from gridcast.operators import summaries as S
from gridcast.operators.models.backtest import HORIZON_MONTHS, backtest, fitted_origins, forecasts
from gridcast.operators.models.forest import forest_regression
from gridcast.operators.models.knn import knn_regression
from gridcast.operators.models.linear import linear_trend
from gridcast.operators.models.points import (HORIZONS, curve_points, horizon_points, series_points,
                                              training_rows)
from gridcast.operators.models.recurrent import NetworkConfig
from gridcast.operators.models.sequence import sequence_forecast as train_sequences
from gridcast.session import build_session, checkpoint_root, fresh_dir, remove_stored, stored
from gridcast.sources.tables import read_monthly_series, read_table

SEED = 42
POINT_MODELS = ("linear", "forest", "knn")
REPORT_MODELS = ("linear", "forest", "knn", "nn")


def published_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.monthly_series(read_table(spark, data_dir, "generation_monthly"))


def split_series(series: DataFrame, seed: int = SEED) -> DataFrame:
    """Series with the shared random hold-out, checkpointed so every model sees one split."""
    checkpoint_root(series.sparkSession)
    return SP.random_holdout(series, seed).checkpoint()


def fit_and_predict(split: DataFrame, points: DataFrame, models=POINT_MODELS, seed: int = SEED) -> DataFrame:
    """Fit each model once per region on the train rows and predict at ``points``."""
    train = training_rows(split)
    fitted = []
    for model in models:
        if model == "linear":
            fitted.append(linear_trend(train, points))
        elif model == "knn":
            fitted.append(knn_regression(train, points))
        elif model == "forest":
            fitted.append(forest_regression(train, points, seed=seed).drop("low", "high"))
        else:
            raise ValueError(f"unknown model {model}")
    return reduce(lambda a, b: a.unionByName(b), fitted)


def _model_rows(spark, data_dir, model, seed):
    split = split_series(published_series(spark, data_dir), seed)
    pred = fit_and_predict(split, series_points(split), (model,), seed)
    return pred.select("region", "month_index", "t", "actual", "split", "prediction")


def linear_trend_table(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Least-squares line per region, predicted at every month."""
    return _model_rows(spark, data_dir, "linear", seed)


def forest_regression_table(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Random forest per region, predicted at every month."""
    return _model_rows(spark, data_dir, "forest", seed)


def knn_regression_table(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Mean of the three nearest training months, at every month."""
    return _model_rows(spark, data_dir, "knn", seed)


def horizon_forecast(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Half-yearly forecasts from July 2022 to January 2025 per region and model."""
    split = split_series(published_series(spark, data_dir), seed)
    pred = fit_and_predict(split, horizon_points(split), POINT_MODELS, seed)
    return pred.select("region", "model", "t", "prediction")


def forecast_horizon_intervals(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """How far the forest's trees disagree at each half-yearly horizon; this promises no coverage."""
    split = split_series(published_series(spark, data_dir), seed)
    return (forest_regression(training_rows(split), horizon_points(split), seed=seed)
            .select("region", "t", "low", "prediction", "high"))


def mean_misses(scored: DataFrame) -> DataFrame:
    """Mean absolute error of replayed forecasts per region and months ahead, for the three point models."""
    misses = [F.avg(F.abs(F.col("actual") - F.col(m))).alias(f"{m}_mae") for m in POINT_MODELS]
    return scored.groupBy("region", "horizon_months").agg(F.count(F.lit(1)).alias("forecasts"), *misses)


def forecast_backtest_job(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """How far past forecasts missed, per region and months ahead."""
    return mean_misses(backtest(published_series(spark, data_dir), seed=seed))


def forecast_release(series: DataFrame, seed: int = SEED, out: str | None = None) -> DataFrame:
    """One forecast per region and months ahead, from the model that missed least there in past forecasts.

    ``mae`` is how far that model missed on average.  Model, error and forecast
    are null where no past forecast could be scored.  The models of each
    region's last month, which know its whole series, are among those fitted to
    replay the past, so nothing is fitted twice.  With ``out``, the release is
    written there; an existing folder is refused.
    """
    origins = stored(fitted_origins(series, seed=seed), "fitted-models")
    last = series.groupBy("region").agg(F.max("month_index").alias("month_index"), F.max("month").alias("last_month"))
    ahead = last.withColumn("horizon_months", F.explode(F.array(*[F.lit(h) for h in HORIZON_MONTHS])))
    misses = mean_misses(backtest(series, origins=origins))
    best = F.array_min(F.array(*[F.struct(F.col(f"{m}_mae").alias("mae"), F.lit(m).alias("model")) for m in POINT_MODELS]))
    chosen = (misses.select("region", "horizon_months", best.alias("best"))
              .join(forecasts(origins), ["region", "horizon_months"]))
    forecast = F.coalesce(*[F.when(F.col("best.model") == m, F.col(m)) for m in POINT_MODELS])
    release = (ahead.join(chosen, ["region", "month_index", "horizon_months"], "left")
               .select("region", "horizon_months", F.add_months("last_month", F.col("horizon_months")).alias("month"),
                       "best.model", "best.mae", forecast.alias("forecast")))
    if out:
        release.write.mode("errorifexists").parquet(out)
        remove_stored(origins)
        return series.sparkSession.read.parquet(out)
    return release


def forecast_release_job(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The forecast release of every published series, written below the checkpoint folder."""
    return forecast_release(published_series(spark, data_dir), seed, fresh_dir(spark, "forecast-release"))


def fitted_curves(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Each model's curve on an even grid, beside its training points."""
    split = split_series(published_series(spark, data_dir), seed)
    curve = fit_and_predict(split, curve_points(split), POINT_MODELS, seed).select(
        "region", "model", F.lit("curve").alias("kind"), "t", F.col("prediction").alias("value"))
    models = F.explode(F.array(*[F.lit(m) for m in POINT_MODELS]))
    train = training_rows(split).select("region", models.alias("model"), F.lit("train").alias("kind"), "t",
                                        F.col("actual").alias("value"))
    return curve.unionByName(train)


def test_points(split: DataFrame) -> DataFrame:
    return series_points(split, "test").where(F.col("split") == "test")


def model_predictions(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """One long table of test, horizon and curve predictions of the three point models."""
    split = split_series(published_series(spark, data_dir), seed)
    points = test_points(split).unionByName(horizon_points(split)).unionByName(curve_points(split))
    pred = fit_and_predict(split, points, POINT_MODELS, seed)
    return pred.select("region", "role", "t", "actual", "model", "prediction")


def _scores(spark, data_dir, seed, metric):
    split = split_series(published_series(spark, data_dir), seed)
    pred = fit_and_predict(split, test_points(split), ("linear", "knn"), seed)
    return metric(pred)


def r2_by_region(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """R² of the linear and nearest-neighbour models on held-out months."""
    return _scores(spark, data_dir, seed, M.r2_by_region)


def mae_by_region(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Mean absolute error of the linear and nearest-neighbour models on held-out months."""
    return _scores(spark, data_dir, seed, M.mae_by_region)


def huber_by_region(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Huber loss (threshold one) of the linear and nearest-neighbour models on held-out months."""
    return _scores(spark, data_dir, seed, M.huber_by_region)


# recurrent network -------------------------------------------------------

def sequence_results(series: DataFrame, config: NetworkConfig | None = None, seed: int = SEED) -> DataFrame:
    """Train every region's network once; checkpointed test, forecast and history rows."""
    checkpoint_root(series.sparkSession)
    samples = SP.chronological_split(SR.sliding_sequences(series))
    window = SR.forecast_window(series)
    return train_sequences(samples, window, config, seed).checkpoint()


def sequence_scores(results: DataFrame) -> DataFrame:
    """R², MAE and Huber loss on each region's chronological test samples."""
    tests = results.where(F.col("role") == "test").withColumn("model", F.lit("nn"))
    return M.scores(tests, ["region"]).select("region", "n_test", "r2", "mae", "huber")


def sequence_forecast(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Recurrent network test predictions and next-step forecast per region."""
    results = sequence_results(published_series(spark, data_dir), seed=seed)
    return (results.where(F.col("role").isin("test", "forecast"))
            .select("region", "role", "month_index", "actual", "prediction"))


def sequence_training_history(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per region and epoch, training and validation loss and MAE."""
    results = sequence_results(published_series(spark, data_dir), seed=seed)
    return (results.where(F.col("role") == "history")
            .select("region", "epoch", "loss", "mae", "val_loss", "val_mae"))


def sequence_test_scores(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The recurrent network's scores on its chronological test samples."""
    return sequence_scores(sequence_results(published_series(spark, data_dir), seed=seed))


# comparison ---------------------------------------------------------------

def model_scores(series: DataFrame, seed: int = SEED, config: NetworkConfig | None = None):
    """Scores and first forecasts of all four models, plus the long prediction table."""
    split = split_series(series, seed)
    points = test_points(split).unionByName(horizon_points(split))
    predictions = stored(fit_and_predict(split, points, POINT_MODELS, seed), "predictions")
    point_scores = M.scores(predictions.where(F.col("role") == "test"))
    first_forecast = (predictions.where((F.col("role") == "horizon") & (F.col("t") == F.lit(HORIZONS[0])))
                      .select("region", "model", F.col("prediction").alias("pred")))
    point_scores = point_scores.join(first_forecast, ["region", "model"], "full_outer")
    nn = sequence_results(series, config, seed)
    nn_scores = sequence_scores(nn).withColumn("model", F.lit("nn"))
    nn_pred = nn.where(F.col("role") == "forecast").select("region", F.col("prediction").alias("pred"))
    nn_scores = nn_scores.join(nn_pred, "region", "full_outer").withColumn("model", F.lit("nn"))
    cols = ["region", "model", "n_test", "r2", "mae", "pred"]
    all_scores = point_scores.select(*cols).unionByName(nn_scores.select(*cols))
    return all_scores, predictions


def comparison_report(series: DataFrame, all_scores: DataFrame) -> DataFrame:
    """One row per region with R², MAE and first forecast of each model."""
    aggs = []
    for model in REPORT_MODELS:
        for metric in ("r2", "mae", "pred"):
            aggs.append(F.max(F.when(F.col("model") == model, F.col(metric))).alias(f"{model}_{metric}"))
    wide = all_scores.groupBy("region").agg(*aggs)
    regions = series.select("region").distinct()
    return regions.join(wide, "region", "left")


def forecast_comparison(series: DataFrame, seed: int = SEED, config: NetworkConfig | None = None,
                        out: str | None = None) -> DataFrame:
    """The four-model comparison report; with ``out``, also writes the report and predictions."""
    all_scores, predictions = model_scores(series, seed, config)
    report = comparison_report(series, all_scores)
    if out:
        predictions.write.mode("errorifexists").parquet(f"{out}/predictions")
        report.write.mode("errorifexists").parquet(f"{out}/report")
        return series.sparkSession.read.parquet(f"{out}/report")
    return report


def best_model_by_region(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Models ranked per region by held-out MAE."""
    all_scores, _ = model_scores(published_series(spark, data_dir), seed)
    return M.best_model_by_region(all_scores)


def forecast_comparison_job(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Comparison report over the published monthly table; outputs below the checkpoint folder."""
    series = published_series(spark, data_dir)
    return forecast_comparison(series, seed, out=fresh_dir(spark, "forecast-comparison"))


def grid_forecast_end_to_end(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """From raw balance reports: monthly series (written once), then the comparison report."""
    out = fresh_dir(spark, "grid-forecast")
    monthly = S.monthly_generation(read_table(spark, data_dir, "balance_reports"))
    monthly.write.mode("errorifexists").parquet(f"{out}/monthly_series")
    kept = spark.read.parquet(f"{out}/monthly_series")
    series = SR.series_from_monthly_generation(kept)
    return forecast_comparison(series, seed, out=out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Compare four forecasters on every monthly series.")
    parser.add_argument("series", help="headerless CSV of region,period,power_gen")
    parser.add_argument("output", help="output folder for the report and predictions; must not exist")
    parser.add_argument("--seed", type=int, default=SEED)
    parser.add_argument("--release", action="store_true",
                        help="write one forecast per horizon from each series' best model instead of the comparison")
    args = parser.parse_args(argv)
    spark = build_session()
    monthly = read_monthly_series(spark, args.series)
    make = forecast_release if args.release else forecast_comparison
    make(SR.monthly_series(monthly.select("region", "period", "power_gen")), args.seed, out=args.output)


if __name__ == "__main__":
    main()
