"""A ledger of runs, for jobs that write to several places.

No file system or broker commits several outputs at once.  So a run first writes down what it is going to
put out, and then notes each output that is written.  A run that was stopped is finished by the next call:
it skips what is noted, and of the one output that may be written in part it adds what is missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlane.sources.topics import path_exists

SCHEMA = "run string, step string"
PLANNED, FINISHED = "planned", "finished"


class Ledger:
    """The steps that the runs of a job have finished, kept in the folder `path`.  One run at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def steps(self) -> DataFrame:
        """One row per run and finished step: run, step."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def note(self, run: str, step: str) -> None:
        self.spark.createDataFrame([(run, step)], SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def of_runs(self, rows: DataFrame, step: str = FINISHED) -> DataFrame:
        """The rows whose `run` has finished `step`; what broken-off runs have written does not count."""
        return rows.join(self.steps().where(f"step = '{step}'").select("run").distinct(), "run", "left_semi")

    def run(self, plan: Callable[[str], None], outputs: dict[str, Callable[[str, bool], None]]) -> None:
        """Finish the run that was stopped, if there is one, then do a new one.

        `plan` gets the id of a new run and stores what the run will put out.  Each of `outputs` gets that id
        and whether an earlier call may have written a part already.
        """
        steps = self.steps()
        stopped = steps.where(f"step = '{PLANNED}'").join(steps.where(f"step = '{FINISHED}'"), "run", "left_anti").first()
        for run in ([stopped.run] if stopped else []) + [None]:
            done = {r.step for r in steps.where(steps.run == run).collect()} if run else set()
            again, run = run is not None, run or uuid.uuid4().hex
            if not again:
                plan(run)
                self.note(run, PLANNED)
            for name, write in outputs.items():
                if name not in done:
                    write(run, again)
                    self.note(run, name)
            self.note(run, FINISHED)


def add_missing(rows: DataFrame, stored: DataFrame | None, keys: list[str]) -> DataFrame:
    """The rows whose `keys` are not in `stored`; all of them if nothing is stored."""
    return rows if stored is None else rows.join(stored.select(keys).distinct(), keys, "left_anti").select(rows.columns)
