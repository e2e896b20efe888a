"""Jobs that build feature tables and train models on them.

A feature table is several times the size of the log, so jobs that use it as an intermediate keep only their result.
"""

import sys
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from slotrank.learning.node_table import node_table
from slotrank.learning.settings import BEST_FIRST, DEFAULT_ROUNDS, Settings
from slotrank.operators.drift import feature_drift
from slotrank.operators.splits import DEFAULT_CUTOFF, is_test
from slotrank.plans import feature_table, run, stored_ranker, tuning, validation
from slotrank.sources.inputs import Inputs
from slotrank.sources.lines import read_lines
from slotrank.sources.staging import new_folder, read_table, scratch


def _features(
    spark: SparkSession, folder: str, output: str | None = None
) -> feature_table.FeatureTable:
    inputs = Inputs(spark, folder)
    return feature_table.build_feature_table(inputs.actions(), inputs.items(), output)


def _print_top_features(validation_result: validation.Validation) -> None:
    print("Most important features:", validation_result.top_features, file=sys.stderr)


def build_feature_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the labelled slots of all targets to ``output``, with all features."""
    return _features(spark, folder, output).rows


def top_signal_feature_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the labelled slots to ``output``, with only the five most important features."""
    path = output or new_folder(spark, "top-signals")
    return feature_table.build_top_signal_table(Inputs(spark, folder).actions(), path)


def model_input_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each slot's IDs, label and feature vector, in model input order."""
    return _features(spark, folder).vectors()


def validate_ranker(
    spark: SparkSession,
    folder: str,
    cutoff: int = DEFAULT_CUTOFF,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Fit a ranker on the train lists before ``cutoff``, print its top features and return holdout MRR and nDCG."""
    with scratch(spark) as stage_result:
        validation_result = validation.validate(
            _features(spark, folder), cutoff, Settings(rounds=rounds)
        )
        _print_top_features(validation_result)
        return stage_result(validation_result.metrics, "validation")


def tune_ranker(
    spark: SparkSession, folder: str, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Grid search hyperparameters within the training split, reporting holdout MRR for the best trial only."""
    with scratch(spark):
        return tuning.tune(
            _features(spark, folder), tuning.settings_grid(Settings(rounds=rounds))
        ).trials


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model input between train and test slots to detect missing, constant or drifted features."""
    with scratch(spark) as stage_result:
        features = _features(spark, folder)
        return stage_result(feature_drift(features.rows, features.inputs), "drift")


def holdout_candidate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranker's score for each holdout slot."""
    with scratch(spark) as stage_result:
        features = _features(spark, folder)
        scores = validation.holdout_scores(features, validation.fit_before(features))
        return stage_result(scores.drop("is_train"), "holdout-scores")


def ranker_learning_curve(
    spark: SparkSession, folder: str, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Compute holdout nDCG after each boosting round, to help choose the number of rounds."""
    with scratch(spark) as stage_result:
        features = _features(spark, folder)
        model = validation.fit_before(features, settings=Settings(rounds=rounds))
        return stage_result(
            validation.learning_curve(features, model, range(rounds + 1)),
            "learning-curve",
        )


def ranker_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranker's top ten features by split count."""
    with scratch(spark):
        return validation.top_features(
            spark, validation.fit_before(_features(spark, folder))
        )


def pointwise_click_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the click probability of each holdout slot with a pointwise classifier."""
    with scratch(spark) as stage_result:
        return stage_result(
            validation.click_probabilities(_features(spark, folder)).drop("is_train"),
            "click-probabilities",
        )


def feature_family_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout MRR with each feature family removed, to show which features justify their compute cost."""
    with scratch(spark) as stage_result:
        return stage_result(
            validation.family_ablation(_features(spark, folder)), "ablation"
        )


def refit_and_score_test(
    spark: SparkSession, folder: str, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Refit the ranker on all labelled lists and return the score and rank of each test slot."""
    with scratch(spark) as stage_result:
        features = _features(spark, folder)
        scores = run.score_test_lists(
            features, run.refit(features, Settings(rounds=rounds))
        )
        return stage_result(scores.drop("is_train"), "test-scores")


def export_ranker_trees(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
    leaves: int = BEST_FIRST.leaves,
    bins: int = BEST_FIRST.max_bins,
) -> DataFrame:
    """Fit best-first trees on the train lists before the cutoff and write them to ``output`` as a node table."""
    settings = replace(BEST_FIRST, rounds=rounds, leaves=leaves, max_bins=bins)
    with scratch(spark):
        nodes = node_table(
            spark, validation.fit_before(_features(spark, folder), settings=settings)
        )
    path = output or new_folder(spark, "ranker-trees")
    nodes.write.parquet(path)
    return read_table(spark, path, nodes.schema)


def explain_test_scores(
    spark: SparkSession, folder: str, ranker_folder: str | None = None
) -> DataFrame:
    """Decompose each test slot's score into feature contributions, to explain changes in rank.

    Uses the ranker saved in ``ranker_folder`` if given; otherwise fits the same model as ``export_ranker_trees``.
    """
    if ranker_folder:
        inputs = Inputs(spark, folder)
        ranker = stored_ranker.Ranker.load(spark, ranker_folder)
        return ranker.explain(inputs.actions(), inputs.items()).drop("is_train")
    with scratch(spark) as stage_result:
        features = _features(spark, folder)
        model = validation.fit_before(features, settings=BEST_FIRST)
        test_features = replace(
            features,
            rows=stage_result(features.rows.filter(is_test()), "test-features"),
        )
    return run.explain_test_lists(test_features, model).drop("is_train")


def check_run_on_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline on a 10% sample of the actions, print the top features and return counts and metrics."""
    report = run.run(Inputs(spark, folder), "check")
    _print_top_features(report.validation)
    return report.summary.drop("n_no_click", "display_mrr")


def full_run_to_submission(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run the pipeline on all actions and return the submission read back from ``output``."""
    return run.run(
        Inputs(spark, folder),
        "full",
        output or new_folder(spark, "submission"),
        settings,
    ).submission


def full_run_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run the pipeline on all actions, print the top features and return per-round metrics for both model fits."""
    report = run.run(
        Inputs(spark, folder),
        "full",
        output or new_folder(spark, "submission"),
        settings,
    )
    _print_top_features(report.validation)
    return report.rounds


def score_delivery_with_stored_ranker(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Train and save a ranker under ``output``, then load it to score the raw input lines and fill their template."""
    inputs = Inputs(spark, folder)
    output = output or new_folder(spark, "stored-ranker")
    # Scoring builds its own feature table, so delete the training table as soon as the ranker is saved.
    with scratch(spark):
        stored_ranker.train(inputs, Settings(rounds=rounds)).save(f"{output}/ranker")
    return stored_ranker.score_delivery(
        f"{output}/ranker", inputs, read_lines(spark, folder), f"{output}/delivery"
    )
