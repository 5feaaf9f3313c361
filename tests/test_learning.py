"""Evaluate trained models by their error on held-out ratings."""

from pathlib import Path

import numpy as np
import pytest

from ratewise.functions.ratings import is_usable
from ratewise.operators.cold_start import predict_effects_from_metadata
from ratewise.runtime import create_literal_df, map_concurrently
from ratewise.sources.catalog import MOVIE_SCHEMA
from ratewise.streaming.models import stream_factor_updates
from tests.support import connect_duckdb, query


def compute_rmse(ratings, prediction):
    return np.sqrt(((ratings.rating - prediction) ** 2).mean(skipna=False))


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_cold_start_uses_genre_labels_for_unseen_genre_combination(spark):
    movies = [(n, "Title (1990)", "Good" if n % 2 else "Bad") for n in range(40)]
    movies += [(40, None, "New|Good"), (41, None, "New|Bad")]
    item_sums_df = create_literal_df(
        spark,
        [(n, 25, 25.0 if n % 2 else -25.0) for n in range(40)],
        "item_id bigint, n bigint, s double",
    )
    cold_start_effects = dict(
        predict_effects_from_metadata(
            item_sums_df, create_literal_df(spark, movies, MOVIE_SCHEMA)
        )
        .filter("n = 0")
        .drop("n")
        .collect()
    )
    assert cold_start_effects[40] > 0.5 and cold_start_effects[41] < -0.5
