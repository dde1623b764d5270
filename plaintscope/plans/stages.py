"""End-to-end pipeline that builds all outputs from archives in four restartable stages.

Stages share data only through the ``out`` directory. Each stage records its completion along with
a hash of its inputs. Later runs skip it only if the hash matches and its outputs exist, so new
archives, changed settings or a rebuilt upstream stage cause the downstream stages to rerun.
"""

import hashlib
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plaintscope.operators.cleaning import START_DATE
from plaintscope.plans import analysis, ingest, training
from plaintscope.runtime import filesystem
from plaintscope.runtime.filesystem import PathType, join
from plaintscope.runtime.journal import Journal
from plaintscope.runtime.session import run_concurrently, create_local_df
from plaintscope.sources import files
from plaintscope.sources.tables import read_table

MODEL = "relief_model"
PREVIEW = "preview"
CARDS = "preview_cards"

OUTPUTS = {
    "build": (ingest.EXPORT, ingest.TABLE, ingest.PROFILE),
    "analyze": (*analysis.CSV_REPORTS, analysis.OVERVIEW),
    "model": (
        MODEL,
        training.METRICS,
        training.CLASSIFICATION_REPORT,
        training.TOP_FEATURES,
    ),
    "report": (PREVIEW, CARDS),
}
STAGES = tuple(OUTPUTS)

_STAGE_DEPENDENCIES = {
    "build": (),
    "analyze": ("build",),
    "model": ("build",),
    "report": ("build", "analyze", "model"),
}
_SUMMARIES = (ingest.PROFILE, analysis.OVERVIEW, training.METRICS)
_UNCOUNTED_OUTPUTS = (MODEL, CARDS)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedRun:
    """A four-stage run over the archives at ``source``. ``max_rows`` sets the build sample size."""

    spark: SparkSession
    source: PathType | None
    out: PathType
    start: date | str = START_DATE
    max_rows: int | None = None

    def run(self, stages: Sequence[str] = STAGES, *, force: bool = False) -> DataFrame:
        """Run any out-of-date ``stages`` in pipeline order, stopping at the first failure.

        Returns one row per output table or report, with its ``row_count`` read from storage.
        """
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(
                f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
            )
        selected_stages = [stage for stage in STAGES if stage in stages]
        for stage in selected_stages:
            self._bring_up_to_date(stage, force)

        outputs = [
            (stage, name)
            for stage in selected_stages
            for name in OUTPUTS[stage]
            if name not in _UNCOUNTED_OUTPUTS
        ]
        counts = run_concurrently(
            self.spark, *(partial(self._count, name) for _, name in outputs)
        )
        rows = ((*output, count) for output, count in zip(outputs, counts))
        return create_local_df(
            self.spark, rows, "stage STRING, output STRING, row_count BIGINT"
        )

    def _path(self, output: str) -> str:
        return join(self.out, output)

    def _journal(self, stage: str) -> Journal:
        return Journal(self.spark, join(self.out, "_stages", stage))

    def _finished(self, stage: str) -> dict | None:
        """Return the stage's latest run record if the run finished and its outputs still exist."""
        record = self._journal(stage).latest()
        outputs_exist = all(
            filesystem.exists(self.spark, self._path(name)) for name in OUTPUTS[stage]
        )
        return record if record and record["finished"] and outputs_exist else None

    def _digest_of_inputs(self, stage: str) -> str:
        inputs = []
        if stage == "build":
            inputs += [self._source_listing(), str(self.start), self.max_rows]
        for upstream_stage in _STAGE_DEPENDENCIES[stage]:
            record = self._finished(upstream_stage)
            if record is None:
                raise FileNotFoundError(
                    f"Stage {stage} needs the outputs of stage {upstream_stage} in {self.out}"
                )
            inputs.append(record["run"])
        return hashlib.sha256(repr(inputs).encode()).hexdigest()

    def _source_listing(self) -> list[filesystem.FileMetadata]:
        """List the names, sizes and modification times of all source files."""
        filesystem.require(self.spark, self.source, "archive source")
        return sorted(filesystem.list_files(self.spark, self.source, recursive=True))

    def _bring_up_to_date(self, stage: str, force: bool) -> None:
        input_hash = self._digest_of_inputs(stage)
        completed_run = self._finished(stage)
        if completed_run and completed_run["inputs"] == input_hash and not force:
            _log.info("Stage %s is up to date", stage)
            return
        _log.info("Running stage %s", stage)
        record = {"run": uuid.uuid4().hex, "inputs": input_hash}
        self._journal(stage).append({**record, "finished": False})
        self._execute(stage)
        self._journal(stage).append({**record, "finished": True})

    def _execute(self, stage: str) -> None:
        spark, get_path = self.spark, self._path
        match stage:
            case "build":
                ingest.build_dataset(
                    spark, self.source, self.out, self.start, self.max_rows
                )
            case "analyze":
                analysis.run_reports(spark, get_path(ingest.TABLE), self.out)
            case "model":
                training.train_and_evaluate(
                    spark, get_path(ingest.EXPORT), get_path(MODEL), self.out
                )
            case "report":
                chart_paths = map(
                    get_path, (ingest.TABLE, analysis.RISKS, training.METRICS, PREVIEW)
                )
                card_paths = map(get_path, (*_SUMMARIES, CARDS))
                run_concurrently(
                    spark,
                    partial(analysis.build_preview, spark, *chart_paths),
                    partial(analysis.write_cards, spark, *card_paths),
                )

    def _count(self, output: str) -> int:
        if output == ingest.TABLE:
            return read_table(self.spark, self._path(output)).count()
        if output in _SUMMARIES:
            return self.spark.read.text(self._path(output)).count()
        return files.read_report_csv(self.spark, self._path(output)).count()
