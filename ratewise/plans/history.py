"""Jobs that derive training sets from the full rating history: point-in-time features and the k-core."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.dates import is_valid_timestamp
from ratewise.functions.numeric import snap_to_zero
from ratewise.functions.ratings import RATING_COLUMNS
from ratewise.functions.statistics import rmse
from ratewise.operators.dense_core import compute_k_core
from ratewise.operators.replay import compute_point_in_time_effects
from ratewise.sources.catalog import Catalog
from ratewise.sources.output import Output


def point_in_time_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each timestamped rating with the mean, counts, effects and ``pred`` as of just before its timestamp.

    These features have no look-ahead bias. ``replay_error`` is the error of an online model that updates
    its effects after every rating. Ratings from the same second are excluded from each other's features.
    """
    output = Output(spark, output_dir)
    timestamped_ratings = (
        Catalog(spark, data_dir)
        .usable_ratings()
        .filter(is_valid_timestamp(F.col("ts")))
    )

    def build_features() -> DataFrame:
        features = compute_point_in_time_effects(timestamped_ratings).select(
            *RATING_COLUMNS,
            "n_item",
            "n_user",
            "mu",
            snap_to_zero("b_i"),
            snap_to_zero("b_u")
        )
        return features.selectExpr("*", "mu + b_i + b_u AS pred")

    replayed = output.stage_table("replayed_ratings", build_features)
    output.publish(
        "replay_error", replayed.agg(*alias_columns(n_scored="count(*)", rmse=rmse()))
    )
    return replayed


def dense_rating_core(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 10-core of the usable ratings to ``rating_core``.

    This is the largest subset in which every user has at least ten movies and every movie at least ten users.
    It excludes keys with only a few ratings, which make neighbourhood and factor models unreliable.
    Duplicate rows count once towards the threshold but are all retained. The core may be empty.
    """
    ratings = Catalog(spark, data_dir).usable_ratings()
    return Output(spark, output_dir).stage_table(
        "rating_core", lambda: compute_k_core(ratings)
    )
