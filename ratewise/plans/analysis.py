"""Model comparison on the train, test and validation splits, as individual jobs or one resumable pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.statistics import meets_target
from ratewise.operators import selection
from ratewise.operators.charts import get_best_and_worst_items
from ratewise.operators.effects import EffectModel, fit_effects
from ratewise.operators.evaluation import compute_errors_by_depth
from ratewise.operators.splitting import Splits, union_with_held_flag, split_ratings
from ratewise.plans.ingest import build_archive_tables
from ratewise.plans.preparation import write_split_tables
from ratewise.plans.profile import write_profile_tables
from ratewise.runtime import materialize, run_concurrently, union_all
from ratewise.sources.catalog import Catalog
from ratewise.sources.folders import list_files
from ratewise.sources.output import Output, Tables


class Analysis:
    """Pipeline stages downstream of the split. Each writes its tables to ``output`` and returns the persisted data."""

    def __init__(self, splits: Splits, movies: DataFrame, output: Output):
        self.splits = splits
        self.movies = movies
        self.output = output

    @classmethod
    def of_catalog(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> "Analysis":
        catalog = Catalog(spark, data_dir)
        splits = split_ratings(catalog.usable_ratings())
        # Materialize to avoid recomputing both splits on every pass of the sweep and the refit.
        materialized_splits = Splits(
            materialize(splits.marked_dev.drop("ts")), splits.validation
        )
        return cls(materialized_splits, catalog.movies(), Output(spark, output_dir))

    def extremes(self) -> Tables:
        def build_tables() -> Tables:
            return {
                f"{side}_items": df
                for side, df in get_best_and_worst_items(
                    self.splits.train, self.movies
                ).items()
            }

        return self.output.stage(["best_items", "worst_items"], build_tables)

    def sweep(self) -> DataFrame:
        """Compute the test error of every model at every penalty."""
        return self.output.stage_table(
            "test_errors", lambda: selection.sweep_all_models(self.splits, self.movies)
        )

    def curves(self, errors: DataFrame) -> DataFrame:
        curves = selection.get_tuning_curves(errors).select(
            "method", "lam", "rmse", "is_best"
        )
        tables = {
            "penalty_curves": curves,
            "chosen_penalties": curves.filter("is_best").drop("is_best"),
        }
        return self.output.stage(list(tables), lambda: tables)["penalty_curves"]

    def validation_score(self, errors: DataFrame) -> DataFrame:
        """Refit on ``dev`` at the best penalty, save the model, and evaluate it on ``validation``."""
        model = self.output.stage_model(
            "final_model",
            EffectModel,
            lambda: selection.refit_at_best_penalty(
                self.splits.dev, errors, self.movies
            ),
        )
        return selection.evaluate_on_validation(
            model, self.splits.validation, self.movies
        )

    def leaderboard(self, errors: DataFrame) -> DataFrame:
        return self.output.stage_table(
            "leaderboard",
            lambda: selection.leaderboard(errors, self.validation_score(errors)),
        )


def analyse_archive_folder(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from a folder of ZIP exports to a validated model, writing each stage's tables.

    The stages are ingestion, splitting, profiling, best and worst item rankings, the penalty sweep and the
    final fit. Returns the ``model_leaderboard`` columns plus ``meets_target``. Rerunning with the
    same ``output_dir`` resumes after the last completed stage.
    """
    output = Output(spark, output_dir, resume=True)
    if output_dir:
        output.claim("archives", list_files(spark, archive_dir))
    ingested = build_archive_tables(spark, archive_dir, output)
    tables = write_split_tables(ingested["facts"], None, output)
    marked_dev = union_with_held_flag(
        tables["train"], tables["test"].unionByName(tables["dropped"])
    )
    analysis = Analysis(
        Splits(marked_dev, tables["validation"]), ingested["movies"], output
    )

    def compare_models() -> DataFrame:
        errors = analysis.sweep()
        return run_concurrently(
            spark, lambda: analysis.leaderboard(errors), lambda: analysis.curves(errors)
        )[0]

    leaderboard, *_ = run_concurrently(
        spark,
        compare_models,
        analysis.extremes,
        lambda: write_profile_tables(tables["dev"], analysis.movies, output),
    )
    return leaderboard.select("*", meets_target()).orderBy("step")


def baseline_model_ladder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how much each effect reduces RMSE without regularization.

    Four models are fitted on train and scored on test: the global mean, then the item, user and genres
    effects added cumulatively. ``improvement_pct`` is the reduction in ``rmse`` from the previous step.
    """
    catalog = Catalog(spark, data_dir)
    splits = split_ratings(catalog.usable_ratings())
    model = fit_effects(splits.train, catalog.movies(), penalty=0)
    errors_by_depth = compute_errors_by_depth(
        model, model.transform_known(splits.held, catalog.movies())
    )
    report = errors_by_depth.select(
        F.expr("depth + 1 AS step"),
        selection.model_name(),
        "n_scored",
        "rmse",
        "improvement_pct",
    )
    return Output(spark, output_dir).publish("baseline_models", report)


def extreme_items_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the top and bottom ten movies by unregularized item effect ``b_i`` on train.

    Returns one row per ``side`` and ``rank``, with the rating count ``n``. Ties are broken by ID.
    These movies usually have very few ratings, which shows why plain averages are unreliable.
    """
    rankings = Analysis.of_catalog(spark, data_dir, output_dir).extremes()
    return union_all(
        rankings[f"{side}_items"].selectExpr(f"'{side}' AS side", "*")
        for side in ("best", "worst")
    )


def tune_penalty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the regularization penalty for the models with one, two and three effects.

    Returns one row per ``method`` and penalty ``lam`` (1.0 to 10.0 in steps of 0.1), fitted on train and scored on
    test. ``is_best`` flags each method's lowest ``rmse``. The validation set is not used.
    """
    analysis = Analysis.of_catalog(spark, data_dir, output_dir)
    return analysis.curves(analysis.sweep())


def final_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the final model and report its error on data that was not used for tuning.

    All three effects are refitted on dev at the best penalty, saved as ``final_model``, and scored on
    validation. Returns one row with ``lam``, ``mu``, the row counts, ``rmse`` and ``meets_target``.
    """
    analysis = Analysis.of_catalog(spark, data_dir, output_dir)
    return analysis.validation_score(analysis.sweep()).select("*", meets_target())


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the RMSE of all eight models, from the global mean baseline to the final model.

    Steps 1 to 4 are the unregularized models and steps 5 to 7 are the regularized models at their best ``lam``,
    all scored on test. Step 8 is the step 7 model refitted on dev and scored on validation.
    """
    analysis = Analysis.of_catalog(spark, data_dir, output_dir)
    return analysis.leaderboard(analysis.sweep()).orderBy("step")
