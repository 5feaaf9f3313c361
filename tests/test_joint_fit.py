"""Compare iterative fits with NumPy equivalents, and connected components with a naive reference implementation."""

import random
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from ratewise.operators import joint_fit
from ratewise.operators.components import summarize_rating_components
from ratewise.operators.joint_fit import NotConvergedError, solve_jointly
from ratewise.plans import joint
from ratewise.plans.common_sql import KNOWN
from ratewise.runtime import IterationCheckpointer, create_literal_df, map_concurrently
from ratewise.sources.catalog import Catalog
from ratewise.sources.output import Output
from tests.support import assert_rows_equal, query

PENALTY = 5
LABELS = "item_id::VARCHAR AS item, user_id::VARCHAR AS user, genres"


class DesignMatrix:
    """The dense design matrix of a catalog, with one column per ``(kind, label)``."""

    def __init__(self, folder, kinds=("item", "user", "genres")):
        train, test = (
            query(folder, f"WITH {KNOWN} SELECT {LABELS}, rating FROM {table}")
            for table in ("usable", "known")
        )
        self.keys = [
            (kind, label) for kind in kinds for label in dict.fromkeys(train[kind])
        ]
        self.x, self.test_x = (self._indicators(pdf, kinds) for pdf in (train, test))
        self.y, self.test_y = (
            pdf.rating.to_numpy() - train.rating.mean() for pdf in (train, test)
        )
        self.n = self.x.sum(axis=0)

    def _indicators(self, pdf: pd.DataFrame, kinds):
        column_index = {key: index for index, key in enumerate(self.keys)}
        x = np.zeros((len(pdf), len(self.keys)))
        for kind in kinds:
            x[
                np.arange(len(pdf)), [column_index[kind, label] for label in pdf[kind]]
            ] = 1
        return x

    def objective(self, effects):
        return float(
            ((self.y - self.x @ effects) ** 2).sum() + PENALTY * (effects**2).sum()
        )

    def best_moves(self, effects):
        """Return each effect's coordinate descent step: the change that is optimal with all other effects held fixed."""
        return (self.x.T @ (self.y - self.x @ effects) - PENALTY * effects) / (
            self.n + PENALTY
        )


def test_joint_solution_is_within_reported_optimality_gap(catalog, tmp_path):
    design = DesignMatrix(catalog.folder)
    fitted = {
        row[:2]: row
        for row in joint.joint_penalized_effects(
            catalog.spark, catalog.folder, str(tmp_path)
        ).collect()
    }
    assert {key: row.n for key, row in fitted.items()} == dict(
        zip(design.keys, design.n)
    )

    effects = np.array([fitted[key].effect for key in design.keys])
    min_objective = design.objective(
        np.linalg.solve(
            design.x.T @ design.x + PENALTY * np.eye(len(effects)),
            design.x.T @ design.y,
        )
    )
    report = Output(catalog.spark, str(tmp_path)).read("convergence").first()
    assert report.objective == pytest.approx(design.objective(effects))
    assert (
        report.objective - min_objective <= report.max_excess <= 0.001 * min_objective
    )
    assert np.abs(design.best_moves(effects)).max() <= 0.01


def test_joint_solver_converges_with_many_duplicate_ratings(spark, catalogs):
    catalog = catalogs["ordinary"]
    ratings_df = catalog.usable_ratings()
    duplicates_df = spark.range(1_000_000).selectExpr(
        "-1L", f"{ratings_df.first().item_id}L", "0.5D", "0L"
    )
    assert solve_jointly(ratings_df.union(duplicates_df), catalog.movies()).passes <= 15


def test_joint_solver_raises_when_not_converged(catalogs):
    catalog = catalogs["ordinary"]
    with pytest.raises(NotConvergedError):
        solve_jointly(catalog.usable_ratings(), catalog.movies(), max_passes=1)


def test_backfitting_updates_one_kind_of_effect_at_a_time(catalog):
    design = DesignMatrix(catalog.folder)
    effects, expected = np.zeros(len(design.keys)), []
    for pass_no in range(1, 11):
        for kind in ("item", "user", "genres"):
            effects += design.best_moves(effects) * [
                key_kind == kind for key_kind, _ in design.keys
            ]
        rmse = float(np.sqrt(((design.test_y - design.test_x @ effects) ** 2).mean()))
        expected.append((pass_no, design.objective(effects), rmse))
    assert_rows_equal(joint.backfitting_curve(catalog.spark, catalog.folder), expected)


def test_gradient_descent_updates_all_effects_simultaneously(catalog):
    design = DesignMatrix(catalog.folder, kinds=("item", "user"))
    effects = np.zeros(len(design.keys))
    for _ in range(20):
        effects += 0.5 * design.best_moves(effects)
    expected = [
        (kind, int(label), int(n), float(b))
        for (kind, label), n, b in zip(design.keys, design.n, effects)
    ]
    assert_rows_equal(
        joint.gradient_descent_effects(catalog.spark, catalog.folder), expected
    )


def reference_connected_components(pairs):
    components = []
    for user, item in pairs:
        connected = [
            component
            for component in components
            if user in component[0] or item in component[1]
        ]
        users, items, edge_counts = zip(({user}, {item}, 1), *connected)
        components = [
            component for component in components if component not in connected
        ]
        components.append((set.union(*users), set.union(*items), sum(edge_counts)))
    return [
        (min(items), len(users), len(items), n_edges)
        for users, items, n_edges in components
    ]


def test_rating_graph_components_match_reference(catalog):
    pairs = catalog.usable_ratings().select("user_id", "item_id").collect()
    assert_rows_equal(
        joint.rating_graph_components(catalog.spark, catalog.folder),
        reference_connected_components(pairs),
    )


def test_each_long_chain_forms_a_single_component(spark):
    ordered = range(400)
    shuffled = random.Random(7).sample(range(1_000, 1_400), 400)
    pairs = [
        (item, linked_item)
        for chain in (ordered, shuffled)
        for item, next_item in zip(chain, chain[1:])
        for linked_item in (item, next_item)
    ]
    components_df = summarize_rating_components(
        create_literal_df(spark, pairs, "user_id bigint, item_id bigint")
    )
    assert_rows_equal(components_df, [(0, 399, 400, 798), (1_000, 399, 400, 798)])


def test_iterative_jobs_handle_empty_ratings(spark, catalogs):
    jobs = [
        joint.joint_penalized_effects,
        joint.gradient_descent_effects,
        joint.rating_graph_components,
        joint.backfitting_curve,
    ]
    results = map_concurrently(
        spark, lambda job: sorted(job(spark, catalogs["empty"].folder).collect()), jobs
    )
    assert results == [[], [], [], [(pass_no, 0.0, None) for pass_no in range(1, 11)]]


def test_backfitting_does_not_accumulate_columns_across_passes(catalogs):
    catalog = catalogs["ordinary"]
    with mock.patch.object(
        joint_fit, "materialize", wraps=joint_fit.materialize
    ) as materialize_spy:
        joint_fit.backfit(
            catalog.usable_ratings(),
            catalog.usable_probes(),
            catalog.movies(),
            passes=2,
        )
    _, first_pass_columns, second_pass_columns = (
        df.columns
        for (df,), _ in materialize_spy.call_args_list
        if "genres" in df.columns
    )
    assert first_pass_columns == second_pass_columns


@pytest.mark.parametrize("accurate", [True, False])
def test_large_scale_fit_matches_default_and_checkpoints_users_only_for_accuracy(
    large_scale, catalogs, accurate
):
    small_catalog = catalogs["ordinary"]
    large_catalog = Catalog(large_scale, catalogs["ordinary"].folder)
    expected = solve_jointly(small_catalog.usable_ratings(), small_catalog.movies())
    with (
        mock.patch.object(
            joint_fit, "LARGEST_SHARE", joint_fit.LARGEST_SHARE if accurate else 0
        ),
        mock.patch.object(
            IterationCheckpointer,
            "store",
            autospec=True,
            side_effect=IterationCheckpointer.store,
        ) as store_spy,
    ):
        fit = solve_jointly(large_catalog.usable_ratings(), large_catalog.movies())
    assert (
        any("user_id" in call.args[1].columns for call in store_spy.call_args_list)
        != accurate
    )
    assert fit.passes == expected.passes > 2
    assert (fit.objective, fit.max_excess) == pytest.approx(
        (expected.objective, expected.max_excess), rel=1e-9
    )
    assert_rows_equal(fit.effects, expected.effects.collect())
