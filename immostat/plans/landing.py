"""Landing jobs: source files and archives into the raw zone."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from immostat import config, schemas
from immostat.config import RunParams
from immostat.functions import normalize_name_col
from immostat.sources import archives as arch
from immostat.sources import raw_zone
from immostat.plans.materialize import written
from immostat.session import broadcast_if_small
from immostat.sources.delimited import SURPLUS_LINE, malformed_lines, normalize_headers, scan_lines_with

log = logging.getLogger(__name__)


class MissingDepartmentColumnError(ValueError):
    """A source file has no department column."""


@dataclass
class Landing:
    """Outcome of a landing: departments written (target order), line counts, and lines set aside."""

    written: list[str]
    counts: dict[str, int]
    n_malformed: int = 0
    malformed: DataFrame | None = None


def land_lines(lines: DataFrame, root: str, run: RunParams, columns: tuple[str, ...] = schemas.RAW_COLUMNS) -> Landing:
    """Writes the target departments' lines under annee=<run year>/dept=<code>.

    Only partitions that receive lines are replaced; a target without lines
    keeps its old partition and is reported. Counting happens during the
    write itself, through observed metrics, so the source is read once.
    """
    if config.DEPARTMENT_COLUMN not in lines.columns:
        raise MissingDepartmentColumnError(f"source has no {config.DEPARTMENT_COLUMN} column")
    targets = run.departments
    kept = lines.where(F.col(config.DEPARTMENT_COLUMN).isin(*targets))
    rows = raw_zone.zone_rows(kept, run.year, columns)
    obs = Observation("landing")
    rows = rows.observe(
        obs, *[F.count_if(F.col("dept") == F.lit(d)).alias(f"n{i}") for i, d in enumerate(targets)]
    )
    raw_zone.write_partitioned(rows, root)
    metrics = obs.get
    counts = {d: int(metrics.get(f"n{i}") or 0) for i, d in enumerate(targets)}
    written = raw_zone.check_coverage(counts, targets)
    log.info("landed %s", counts)
    return Landing(written, counts)


def land_raw(spark: SparkSession, source_path: str, root: str, run: RunParams) -> Landing:
    """One delimited source file into the raw zone, every source column as text.

    A line with more fields than the header would put values into wrong columns, so
    such lines do not land. They are counted on the way and, if there are any, written as they are to a
    new table under ``<root>/_malformed``, which ``Landing.malformed`` returns.
    """
    obs = Observation("malformed_lines")
    lines = normalize_headers(scan_lines_with(spark, source_path, run.departments)).observe(obs, F.count(SURPLUS_LINE).alias("n"))
    good = lines.where(F.col(SURPLUS_LINE).isNull()).drop(SURPLUS_LINE)
    landed = land_lines(good, root, run, tuple(good.columns))
    landed.n_malformed = int(obs.get["n"])
    if landed.n_malformed:
        path = f"{root.rstrip('/')}/_malformed/landing={uuid.uuid4().hex}"
        malformed_lines(spark, source_path).write.parquet(path)
        landed.malformed = spark.read.parquet(path)
        log.warning("%d line(s) with surplus fields set aside; see %s", landed.n_malformed, path)
    return landed


@dataclass
class ArchiveLanding:
    """Outcome of landing archives: its id, the lines written per department, and what became of each archive.

    ``archives`` has a row for each: ``path``, ``member``, ``size``, the ``reason`` for
    rejecting it (NULL if its lines landed) and the columns ``missing`` for the analysis.
    """

    landing: str
    counts: dict[str, int]
    archives: DataFrame

    @property
    def n_lines(self) -> int:
        return sum(self.counts.values())

    @property
    def rejected(self) -> DataFrame:
        return self.archives.where("reason is not null").select("path", "reason")

    @property
    def unanalysed(self) -> DataFrame:
        """Archives that landed but lack columns the analysis needs."""
        return self.archives.where("reason is null and size(missing) > 0").select("path", "missing")


class NoArchiveLinesError(RuntimeError):
    """No archive yielded a line for a target department."""


ARCHIVE_COLUMNS = (
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "code_postal",
    "code_departement",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
)

ARCHIVE_ZONE_COLUMNS = ("path", "line_no", "annee", "dept") + ARCHIVE_COLUMNS


def inspected(archives: DataFrame) -> DataFrame:
    """One row per archive: ``path``, ``member``, ``size``, ``header``, ``reason`` and ``missing``; saved.

    ``reason`` tells why an archive is rejected: its text member is missing, empty, damaged,
    not UTF-8 or under the minimum size, or its header lacks the department field. ``missing`` lists the columns that the
    analysis needs and the header lacks.
    """
    fields = F.split("header", r"\|", -1)
    reason = F.coalesce(
        "fault",
        F.when(F.col("size") < config.MIN_TEXT_BYTES, f"text member under {config.MIN_TEXT_BYTES} bytes"),
        F.when(~F.array_contains(fields, config.ARCHIVE_DEPARTMENT_HEADER), f"no '{config.ARCHIVE_DEPARTMENT_HEADER}' field in header"),
    )
    missing = arch.required_in(F.transform(fields, normalize_name_col))
    return written(arch.checked_members(archives).select("path", "member", "size", "header", reason.alias("reason"), missing.alias("missing")), "archive-members")


def archive_rows(archives: DataFrame, members: DataFrame, run: RunParams) -> DataFrame:
    """One row per data line of an accepted archive whose 'Code departement' field is a target.

    Fields are named by the normalised header. ``members`` are the archives as ``inspected``. Lines go straight
    from the archives to whoever reads them; they are never kept in between.
    """
    fields = F.split("header", r"\|", -1)
    names = F.transform(fields, normalize_name_col)
    accepted = members.where("reason is null").select(
        "path",
        F.array_position(fields, config.ARCHIVE_DEPARTMENT_HEADER).cast("int").alias("_dept_pos"),
        *[F.array_position(names, c).cast("int").alias(f"_p_{c}") for c in ARCHIVE_COLUMNS],
    )
    # One header row per archive: broadcast it when its size is proven small,
    # so a huge archive's lines are never shuffled to one task by path.
    accepted = broadcast_if_small(accepted)
    lines = arch.archive_lines(archives.join(accepted, "path", "left_semi")).where("line_no > 1")
    joined = lines.select("path", "line_no", F.split("line", r"\|", -1).alias("_f")).join(accepted, "path")

    def field(pos):
        return F.nullif(F.when(pos > 0, F.get(F.col("_f"), pos - 1)), F.lit(""))

    dept = field(F.col("_dept_pos"))
    return joined.where(dept.isin(*run.departments)).select(
        "path",
        "line_no",
        F.lit(run.year).cast("int").alias("annee"),
        dept.alias("dept"),
        *[field(F.col(f"_p_{c}")).alias(c) for c in ARCHIVE_COLUMNS],
    )


def land_archives(archives: DataFrame, root: str, run: RunParams) -> ArchiveLanding:
    """Many archives at once into the raw zone partitioned by annee/dept/archive.

    Each archive has partitions of its own. A landing replaces all lines that the run
    year has of the archives it is given, also where a corrected archive has no lines any more for
    a department, or is rejected now; other archives stay as they are. What became of each archive is written
    beside the zone in a new folder under ``<root>/_archives`` for each landing
    and returned as a table, so the list never has to pass through the driver.
    Fails when no archive yields a line.
    """
    landing = uuid.uuid4().hex
    members = inspected(archives)
    rows = archive_rows(archives, members, run)
    obs = Observation("archive_landing")
    rows = rows.observe(obs, *[F.count_if(F.col("dept") == d).alias(f"n{i}") for i, d in enumerate(run.departments)])
    raw_zone.write_partitioned(rows.withColumns({"landing": F.lit(landing), "archive": F.sha1("path")}), root, "archive")
    counts = {d: int(obs.get.get(f"n{i}") or 0) for i, d in enumerate(run.departments)}
    clear_earlier_lines(members, root, run, landing)
    outcome = f"{root.rstrip('/')}/_archives/landing={landing}"
    members.drop("header").write.parquet(outcome)
    out = ArchiveLanding(landing, counts, landed_archives(archives.sparkSession, root, landing))
    log.warning("%d archive(s) rejected, %d landed without columns to analyse; see %s", out.rejected.count(), out.unanalysed.count(), outcome)
    if not out.n_lines:
        raise NoArchiveLinesError("no archive yielded a line for the target departments")
    return out


def clear_earlier_lines(members: DataFrame, root: str, run: RunParams, landing: str) -> None:
    """Empties the partitions in which archives of this landing still have lines of an earlier one.

    An emptied partition keeps one row without a path, which readers of the zone leave out.
    """
    zone = members.sparkSession.read.schema(_archive_zone_schema("landing string, archive string")).parquet(root)
    own = broadcast_if_small(members.select(F.sha1("path").alias("archive")))
    earlier = zone.where((F.col("annee") == run.year) & F.col("path").isNotNull() & ~F.col("landing").eqNullSafe(landing))
    stale = written(earlier.join(own, "archive", "left_semi").select("annee", "dept", "archive").distinct(), "stale-partitions")
    if not stale.isEmpty():
        empty = [F.lit(None).cast("long" if c == "line_no" else "string").alias(c) for c in ("path", "line_no", *ARCHIVE_COLUMNS)]
        raw_zone.write_partitioned(stale.select(*empty, F.lit(landing).alias("landing"), "annee", "dept", "archive"), root, "archive")


def archive_report(archives: DataFrame, run: RunParams) -> DataFrame:
    """One row per archive: its text member and size, data lines, lines that a
    landing writes (target departments only) and the rejection reason (NULL
    when accepted). Every figure is a per-archive aggregate, so a huge archive
    is counted with partial aggregation rather than gathered in one task.
    """
    members = inspected(archives)
    data = arch.archive_lines(archives).where("line_no > 1").groupBy("path").agg(F.count(F.lit(1)).alias("data_lines"))
    landed = archive_rows(archives, members, run).groupBy("path").agg(F.count(F.lit(1)).alias("lines_landed"))
    out = members.join(data, "path", "left").join(landed, "path", "left")
    figures = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("data_lines", "lines_landed")]
    return written(out.select("path", "member", "size", *figures, "reason"), "archive-report")


def landed_archives(spark: SparkSession, root: str, landing: str) -> DataFrame:
    """What became of each archive of a landing (see ``ArchiveLanding.archives``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/_archives/landing={landing}")


def analysed_lines(spark: SparkSession, root: str, landing: str, run: RunParams, written: list[str]) -> DataFrame:
    """Lines of the analysed department that a landing wrote, without archives that lack columns of the analysis."""
    lacking = landed_archives(spark, root, landing).where("reason is null and size(missing) > 0").select("path")
    dept = raw_zone.choose_department(written)
    lines = read_archive_zone(spark, root, landing).where((F.col("annee") == run.year) & (F.col("dept") == dept))
    return lines.join(broadcast_if_small(lacking), "path", "left_anti")


def _archive_zone_schema(further: str = "") -> str:
    columns = ["path string", "line_no long", *[f"{c} string" for c in ARCHIVE_COLUMNS], "annee int", "dept string", *filter(None, [further])]
    return ", ".join(columns)


def read_archive_zone(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """The raw zone written by archive landings, or what one ``landing`` wrote of it."""
    zone = spark.read.schema(_archive_zone_schema("landing string")).parquet(root).where("path is not null")
    return (zone.where(F.col("landing") == landing) if landing else zone).select(*ARCHIVE_ZONE_COLUMNS)
