"""Manage a job's output directory and its resumable stages."""

from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ratewise.runtime import map_concurrently, new_shared_path, scratch_scope
from ratewise.sources.reports import have_same_rows
from ratewise.sources.tables import SnapshotTable, VersionStore

Tables = Mapping[str, DataFrame]
Model = TypeVar("Model")


class Output:
    """Named output tables under ``folder``, which defaults to a new directory in shared storage.

    With ``resume``, a stage whose tables all exist is read back instead of recomputed.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, resume: bool = False
    ):
        self.spark = spark
        self.folder = folder or new_shared_path(spark, "output")
        self.resume = resume

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name))

    def versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        return self.table(name).replace(df)

    def publish_all(self, tables: Tables) -> Tables:
        """Overwrite several tables concurrently and read them back."""
        published_dfs = map_concurrently(
            self.spark, lambda name: self.publish(name, tables[name]), tables
        )
        return dict(zip(tables, published_dfs))

    def claim(self, name: str, manifest_df: DataFrame) -> None:
        """Record the input file manifest as table ``name``, or raise if a different one is already recorded."""
        if not self.table(name).exists():
            self.publish(name, manifest_df)
        elif not have_same_rows(manifest_df, self.read(name)):
            raise ValueError(
                f"{self.folder} holds the results of other {name}; choose a new output folder."
            )

    def stage(self, names: Sequence[str], build_fn: Callable[[], Tables]) -> Tables:
        """Return the named tables, building and publishing any that cannot be resumed. Cleans up intermediate tables."""
        existing_tables = {
            name: self.read(name)
            for name in names
            if self.resume and self.table(name).exists()
        }
        if len(existing_tables) == len(names):
            return existing_tables
        with scratch_scope(self.spark):
            built_tables = build_fn()
            return existing_tables | self.publish_all(
                {
                    name: built_tables[name]
                    for name in names
                    if name not in existing_tables
                }
            )

    def stage_table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Run ``stage`` for a single table."""
        return self.stage([name], lambda: {name: build_fn()})[name]

    def stage_model(
        self, name: str, model_cls: type[Model], fit_fn: Callable[[], Model]
    ) -> Model:
        """Fit and save a model, or load the saved one when resuming. ``model_cls`` must have ``save`` and ``load``."""
        versions = self.versions(name)
        if self.resume and versions.committed():
            return model_cls.load(self.spark, versions.latest())
        model = fit_fn()
        with versions.new() as version_dir:
            model.save(self.spark, version_dir)
        return model
