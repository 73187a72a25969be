"""Reports on tuning trials, which log one accuracy per run, configuration, fold and playlist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from segue.defaults import CONTENT
from segue.functions.numbers import desc_rounded, is_finite
from segue.plans.numbering import first_rows
from segue.sources.schemas import HYPERPARAMS


def config_accuracy(trials: DataFrame, configs: DataFrame) -> DataFrame:
    """Count the `folds` and average their mean accuracies, per run and known configuration.

    Duplicate trials and trials without a finite accuracy are dropped first.
    """
    return (
        trials.filter(is_finite(col("accuracy")))
        .distinct()
        .groupBy("run_id", "config_id", "fold")
        .agg(avg("accuracy").alias("accuracy"))
        .groupBy("run_id", "config_id")
        .agg(
            count("*").cast("int").alias("folds"),
            avg("accuracy").alias("average_accuracy"),
        )
        .join(configs, "config_id")
    )


def accuracy_by_parameter(results: DataFrame) -> DataFrame:
    """Compute tuning curves: the mean and best `config_accuracy` per hyperparameter value."""
    param_cols = [
        col(f"hyperparams.{name}").cast("double").alias(name) for name in HYPERPARAMS
    ]
    id_cols = ["run_id", "model_type", "average_accuracy"]
    return (
        results.select(*id_cols, *param_cols)
        .unpivot(id_cols, list(HYPERPARAMS), "parameter", "param_value")
        .filter(col("param_value").isNotNull())
        .groupBy("run_id", "model_type", "parameter", "param_value")
        .agg(
            count("*").alias("configs"),
            avg("average_accuracy").alias("mean_accuracy"),
            F.max("average_accuracy").alias("best_accuracy"),
        )
    )


def best_configs(results: DataFrame) -> DataFrame:
    """Return the best configuration per run and model type, breaking ties by grid order."""
    order = [desc_rounded("average_accuracy"), "config_id"]
    return first_rows(results, ["run_id", "model_type"], order)


def best_fully_trained(results: DataFrame) -> DataFrame:
    """Return the best content configuration per run, vector size and training mode (`sg`).

    For each window size, only the configuration with the most epochs is considered.
    """
    required_params = ["vector_size", "sg", "window_size", "epochs"]
    content_results = (
        results.filter(col("model_type") == CONTENT)
        .select(
            "run_id",
            "config_id",
            "hyperparams.*",
            col("average_accuracy").alias("accuracy"),
        )
        .dropna(subset=required_params)
    )
    group_keys = ["run_id", "vector_size", "sg"]
    fully_trained = first_rows(
        content_results, [*group_keys, "window_size"], [desc("epochs"), "config_id"]
    )
    best = first_rows(
        fully_trained, group_keys, [desc_rounded("accuracy"), "config_id"]
    )
    return best.select(*group_keys, "config_id", "window_size", "epochs", "accuracy")
