"""The daily job, resumable step by step.

Steps run in order: land the source, analyse and publish, write the
ranking report, compute and store the trend. The source is a delimited file, or
ZIP archives of such files. Each finished step is recorded
in a small journal table under the warehouse root, with the run's parameters
and the state of its source file; a restart with the same ones skips recorded
steps and resumes from the first unfinished one. A corrected file or other
parameters start the job anew. Every step is also idempotent on its own (partition
overwrite, keyed merges, audit time = the run's ``run_ts``), so repeating a
step whose record was lost changes nothing.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.config import RunParams, previous_month
from immostat.plans import analysis, landing, publishing, reporting
from immostat.sources import raw_zone
from immostat.sources.archives import archive_files

log = logging.getLogger(__name__)

STEPS = ("land", "publish", "ranking_report", "trend_analysis")


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one deployment: stored tables, raw zone, reports, journal."""

    root: str

    @property
    def tables(self) -> str:
        return self.root.rstrip("/")

    @property
    def raw(self) -> str:
        return f"{self.tables}/raw"

    @property
    def archives(self) -> str:
        """The raw zone of zipped sources, whose lines are kept apart by archive."""
        return f"{self.tables}/raw-archives"

    @property
    def reports(self) -> str:
        return f"{self.tables}/reports"

    @property
    def journal(self) -> str:
        return f"{self.tables}/_journal"


def source_state(files: DataFrame) -> str:
    """Changes whenever a file of the source is added, removed, resized or written anew."""
    row = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modification_time"))).first()
    return json.dumps(list(row))


def source_files(spark: SparkSession, source: str | DataFrame) -> tuple[DataFrame, bool]:
    """``path``, ``length`` and ``modification_time`` of the source's files, and whether they are ZIP archives."""
    if isinstance(source, DataFrame):
        return source, True
    archives = archive_files(spark, source)
    if not archives.isEmpty():
        return archives, True
    files = spark.read.format("binaryFile").load(source)
    return files.select("path", "length", F.col("modificationTime").alias("modification_time")), False


def completed_steps(spark: SparkSession, wh: Warehouse, run: RunParams, inputs: str | None = None) -> dict[str, dict]:
    """Steps recorded as finished for the run date (and ``inputs``, if given), with their details."""
    try:
        j = spark.read.schema("step string, detail string, inputs string, run_date string").parquet(wh.journal)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    if inputs is not None:
        j = j.where(F.col("inputs") == inputs)
    rows = j.where(F.col("run_date") == run.run_date.isoformat()).select("step", "detail").collect()
    return {r["step"]: json.loads(r["detail"]) for r in rows}


def record_step(spark: SparkSession, wh: Warehouse, run: RunParams, step: str, detail: dict, inputs: str) -> None:
    df = spark.createDataFrame(
        [(step, json.dumps(detail), inputs, run.run_date.isoformat())], "step string, detail string, inputs string, run_date string"
    )
    df.coalesce(1).write.mode("append").partitionBy("run_date").parquet(wh.journal)


@dataclass
class DailyRun:
    """Steps run and skipped, and what the steps reported."""

    ran: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    details: dict[str, dict] = field(default_factory=dict)


def daily_run(
    spark: SparkSession,
    source: str | DataFrame,
    wh: Warehouse,
    run: RunParams,
    stop_after: str | None = None,
) -> DailyRun:
    """Runs (or resumes) the daily job for ``run.run_date``.

    ``source`` is the path of a delimited file, of a ZIP archive or of a folder with either,
    or a table of archives with ``path``, ``length``, ``modification_time`` and ``content``.
    An archive that lacks columns of the analysis is landed but not analysed.
    ``stop_after`` ends the run after the named step, leaving the rest for a
    later call with the same parameters.
    """
    files, zipped = source_files(spark, source)
    inputs = f"{run} {source_state(files)}"
    done = completed_steps(spark, wh, run, inputs)
    out = DailyRun()
    period = run.period

    for step in STEPS:
        if step in done:
            out.skipped.append(step)
            out.details[step] = done[step]
        else:
            if step == "land" and zipped:
                landed = landing.land_archives(files, wh.archives, run)
                written = raw_zone.check_coverage(landed.counts, run.departments)
                detail = {"written": written, "counts": landed.counts, "landing": landed.landing}
            elif step == "land":
                landed = landing.land_raw(spark, source, wh.raw, run)
                detail = {"written": landed.written, "counts": landed.counts, "malformed": landed.n_malformed}
            elif step == "publish":
                land = out.details["land"]
                if zipped:
                    part = landing.analysed_lines(spark, wh.archives, land["landing"], run, land["written"])
                else:
                    part = raw_zone.scan_partition(spark, wh.raw, run.year, land["written"], columns=None)
                res = analysis.analyse(part, run)
                n = publishing.publish(spark, wh.tables, res.postal, res.market, run)
                detail = {"n_written": n, "rows_in": res.rows_in, "rows_out": res.rows_out}
            elif step == "ranking_report":
                n = out.details["publish"]["n_written"]
                rep = reporting.ranking_report(spark, wh.tables, period, n)
                path = f"{wh.reports}/run_date={run.run_date.isoformat()}/ranking"
                rep.write(path)
                detail = {"path": path}
            else:
                res = reporting.trend_analysis(spark, wh.tables, period)
                path = f"{wh.reports}/run_date={run.run_date.isoformat()}/trend"
                res.report.write(path)
                py, pm = previous_month(*period)
                detail = {"path": path, "previous": [py, pm]}
            record_step(spark, wh, run, step, detail, inputs)
            out.ran.append(step)
            out.details[step] = detail
            log.info("step %s done: %s", step, detail)
        if step == stop_after:
            break
    return out
