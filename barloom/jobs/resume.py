"""A resumable analysis job that skips datasets completed by an earlier run."""

import hashlib
import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom import storage
from barloom.datasets import PORTFOLIO, RISK, SUMMARY, TECHNICAL, Dataset
from barloom.functions.hashing import row_hash
from barloom.jobs.analysis import publish_datasets
from barloom.operators.cleaning import clean_bars
from barloom.operators.reports import compute_control_totals
from barloom.schemas import RAW_BARS
from barloom.settings import DEFAULT_ANALYSIS, AnalysisSettings
from barloom.sinks.csv_folder import CsvSink, read_csv

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResumedRun:
    """The published datasets and the number of the run that completed each one.

    ``subtotals`` holds per-date aggregates of the datasets that this run has already read back.
    """

    datasets: dict[Dataset, DataFrame]
    finished_in_run: dict[Dataset, int]
    subtotals: dict[Dataset, DataFrame] = field(default_factory=dict)

    def describe(self) -> DataFrame:
        """Return each dataset's completing run number, row count and control total."""
        runs = (
            F.lit(value)
            for d, run in self.finished_in_run.items()
            for value in (d.name, run)
        )
        finished = F.create_map(*runs)[F.col("dataset")].alias("finished_in_run")
        totals = compute_control_totals(self.datasets | self.subtotals)
        return totals.select("dataset", finished, "row_count", "check_total")


def run_resumable(
    raw_df: DataFrame, output: CsvSink, settings: AnalysisSettings = DEFAULT_ANALYSIS
) -> ResumedRun:
    """Publish the four datasets, reusing any that an earlier run completed from the same input."""
    count, fingerprint = _count_and_fingerprint(raw_df, settings)
    journal = _RunJournal(
        raw_df.sparkSession, replace(output, expected_bars=count), fingerprint
    )
    # Cleaning scans its input eagerly, and a reused output only needs the schema.
    bars = clean_bars(raw_df.limit(0) if journal.keeps(TECHNICAL) else raw_df)
    subtotals = {}

    def collect_subtotals(daily_df: DataFrame) -> None:
        # A run that writes no summary has not read the technical rows back.
        if not all(map(journal.keeps, (PORTFOLIO, RISK, SUMMARY))):
            subtotals[TECHNICAL] = raw_df.sparkSession.createDataFrame(
                daily_df.toArrow()
            )

    datasets = publish_datasets(bars, journal, settings, collect_subtotals)
    finished = {dataset: journal.finished_in(dataset) for dataset in datasets}
    return ResumedRun(datasets, finished, subtotals)


class _RunJournal:
    """Publishes to a CSV folder and records the start and end of each write in ``_runs``.

    Each entry is an empty marker file whose name encodes the run, dataset and event. Only a
    dataset's latest entry counts, so restarting a write invalidates an earlier "finished" marker.
    """

    def __init__(self, spark: SparkSession, output: CsvSink, fingerprint: str) -> None:
        self._spark, self._output = spark, output
        self._folder = f"{output.folder}/_runs"
        self._finished = f"finished-{fingerprint}"
        self._run = max((run for run, _, _ in self._entries()), default=0) + 1
        self._kept: dict[Dataset, int | None] = {}

    def finished_in(self, dataset: Dataset) -> int | None:
        events = [
            (run, event) for run, name, event in self._entries() if name == dataset.name
        ]
        run, event = max(events, default=(None, None))
        output_exists = storage.exists(self._spark, self._output.path(dataset))
        return run if event == self._finished and output_exists else None

    def keeps(self, dataset: Dataset) -> int | None:
        """Return the earlier run whose output is reused, if any. The first result is cached."""
        return self._kept.setdefault(dataset, self.finished_in(dataset))

    def publish(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        if run := self.keeps(dataset):
            _log.info("keeping %s from run %d", dataset.name, run)
            return read_csv(self._spark, self._output.path(dataset), df.schema)
        self._note(dataset, "begun")
        published = self._output.publish(dataset, df)
        self._note(dataset, self._finished)
        return published

    def _entries(self) -> list[tuple[int, str, str]]:
        fields = (
            name.split(".") for name in storage.list_dir(self._spark, self._folder)
        )
        return [(int(run), dataset, event) for run, dataset, event in fields]

    def _note(self, dataset: Dataset, event: str) -> None:
        storage.create_marker(
            self._spark, f"{self._folder}/{self._run:06d}.{dataset.name}.{event}"
        )


def _count_and_fingerprint(
    raw_df: DataFrame, settings: AnalysisSettings
) -> tuple[int, str]:
    """Return the bar count and a hash of the bars and settings, ignoring order and partitioning."""
    count, hash_sum = raw_df.agg(
        F.count("*"), F.sum(row_hash(RAW_BARS).cast("decimal(20, 0)"))
    ).first()
    return (
        count,
        hashlib.sha256(repr(((count, hash_sum), settings)).encode()).hexdigest()[:32],
    )
