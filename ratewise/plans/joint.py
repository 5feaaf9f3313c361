"""Jobs that fit all effects jointly and check the rating graph connectivity that those fits depend on."""

from pyspark.sql import DataFrame, SparkSession

from ratewise.functions.numeric import snap_to_zero
from ratewise.operators import joint_fit
from ratewise.operators.components import summarize_rating_components
from ratewise.operators.gradient_descent import fit_gradient_descent
from ratewise.runtime import create_literal_df
from ratewise.sources.catalog import Catalog
from ratewise.sources.output import Output


def joint_penalized_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the item, user and genre effects jointly rather than sequentially, with a penalty of 5.

    Returns one row per ``kind`` and ``label``. The ``convergence`` table records the number of passes,
    the final objective and an upper bound on its optimality gap.
    """
    catalog = Catalog(spark, data_dir)
    fit = joint_fit.solve_jointly(catalog.usable_ratings(), catalog.movies())
    convergence = create_literal_df(
        spark,
        [(fit.passes, fit.objective, fit.max_excess)],
        "passes int, objective double, max_excess double",
    )
    return Output(spark, output_dir).publish_all(
        {"effects": fit.effects, "convergence": convergence}
    )["effects"]


def backfitting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten backfitting passes to measure the accuracy lost by stopping after one.

    Returns one row per ``pass_no``, with the penalized training ``objective`` and the ``rmse`` on the
    known probes.
    """
    catalog = Catalog(spark, data_dir)
    return joint_fit.backfit(
        catalog.usable_ratings(), catalog.usable_probes(), catalog.movies()
    )


def gradient_descent_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit item and user effects jointly in twenty gradient descent steps; return one ``effect`` per ``kind`` and id."""
    effects = fit_gradient_descent(Catalog(spark, data_dir).usable_ratings())
    return effects.withColumn("effect", snap_to_zero("effect"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph.

    Effects are only comparable within a component. Returns one row per ``component``, identified by its
    smallest movie id, with its user, movie and rating counts.
    """
    return summarize_rating_components(Catalog(spark, data_dir).usable_ratings())
