"""Job output directories containing CSV reports, Parquet tables and saved models."""

import logging
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tabwright.execution import map_concurrently, create_small_df
from tabwright.operators.stage import load_model, save_model
from tabwright.sources.csv import REJECTED_LINES_SCHEMA, write_csv
from tabwright.sources.tables import Source

logger = logging.getLogger(__name__)

Report = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunFolder:
    """An output directory containing ``reports/<name>``, ``tables/<name>`` and ``models/<name>``.

    Writing an artifact overwrites its previous version and leaves other artifacts unchanged.
    """

    spark: SparkSession
    path: str

    def write_report(self, name: str, df: DataFrame) -> None:
        """Write a report as CSV with a header, in a single file unless it is large."""
        write_csv(df.hint("rebalance"), self._target(f"reports/{name}"), "overwrite")

    def write_reports(self, df: DataFrame, reports: Mapping[str, Report]) -> None:
        """Compute and write multiple reports on the same DataFrame concurrently."""

        def write(name: str) -> None:
            self.write_report(name, reports[name](df))

        map_concurrently(self.spark, write, reports)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back. Downstream steps should use the returned copy."""
        df.write.mode("overwrite").parquet(self._target(f"tables/{name}"))
        return self.table(name)

    def write_model(self, name: str, model: MLWritable) -> None:
        save_model(model, self._target(f"models/{name}"), replace=True)

    def save(
        self, tables: Mapping[str, DataFrame], models: Mapping[str, MLWritable]
    ) -> None:
        """Save tables and models so work can resume without rereading the source or refitting."""
        map_concurrently(
            self.spark, lambda item: self.write_table(*item), tables.items()
        )
        map_concurrently(
            self.spark, lambda item: self.write_model(*item), models.items()
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/tables/{name}")

    def model(self, name: str) -> Any:
        return load_model(self.spark, self.model_path(name))

    def model_path(self, name: str) -> str:
        return f"{self.path}/models/{name}"

    def _target(self, artifact: str) -> str:
        return f"{self.path}/{artifact}"


@dataclass(frozen=True)
class JobRun(RunFolder):
    """A job's output directory, with a CSV ``manifest`` listing the artifacts of a completed run.

    The manifest is truncated before the first artifact is written and populated after the last, so
    partial output from a failed run cannot be mistaken for a complete result.
    """

    _items: set[str] = field(default_factory=set, init=False)
    _rejected: list[DataFrame] = field(default_factory=list, init=False)
    _lock: threading.Lock = field(default_factory=threading.Lock, init=False)

    def quarantining(self, source: str | Source) -> Source:
        """Return the source, configured to route malformed CSV lines to the 'quarantine' table."""
        return Source.of(source)._replace(quarantine=self._rejected.append)

    def finish(self) -> None:
        """Write the quarantine table, even if it is empty, and then the manifest."""
        (rejected,) = self._rejected or [
            create_small_df(self.spark, [], REJECTED_LINES_SCHEMA)
        ]
        if count := self.write_table("quarantine", rejected).count():
            logger.warning(
                "%d lines are not records; see %s/tables/quarantine", count, self.path
            )
        self._write_manifest()

    def _target(self, artifact: str) -> str:
        with self._lock:
            if not self._items:
                self._write_manifest()
            self._items.add(artifact)
        return super()._target(artifact)

    def _write_manifest(self) -> None:
        manifest = create_small_df(
            self.spark, [[item] for item in sorted(self._items)], "item string"
        )
        write_csv(manifest.coalesce(1), f"{self.path}/manifest", "overwrite")
