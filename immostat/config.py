"""Constants that decide results, and the run parameters of a daily job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Departments landed in the raw zone, in landing order.
TARGET_DEPARTMENTS: tuple[str, ...] = ("75", "92")

# The department analysed; another landed one is used only when it is missing.
ANALYSED_DEPARTMENT = "75"

# Paris postal codes: 75001 to 75020, plus 75116 (the second code of district 16).
PARIS_POSTAL_CODES: tuple[str, ...] = tuple(f"750{i:02d}" for i in range(1, 21)) + ("75116",)

# The postal code that belongs to district 16 although its last digits say 16 too.
DISTRICT_16_EXTRA_CODE = "75116"

# Labels kept by cleaning, compared exactly (case, accents and spaces count).
FLAT_LABEL = "Appartement"
HOUSE_LABEL = "Maison"
SALE_LABEL = "Vente"

# Built-area bounds in m2, both included, and the price floor (strictly above).
MIN_AREA = 9.0
MAX_AREA = 500.0
MIN_PRICE = 10000.0

# Columns the analysis needs, in the order missing ones are reported.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "code_postal",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
)

# Column holding the department code after header normalisation.
DEPARTMENT_COLUMN = "code_departement"

# Header field that archives must hold, exactly as written, to be landed.
ARCHIVE_DEPARTMENT_HEADER = "Code departement"

# Smallest plausible extracted sales file, in bytes.
MIN_TEXT_BYTES = 1000

# Oldest year a catalogue title may carry to count as a yearly file.
MIN_CATALOG_YEAR = 2000

# Number of rows a ranking report keeps.
RANKING_SIZE = 20


@dataclass(frozen=True)
class RunParams:
    """Parameters of one daily run.

    ``run_date`` labels the statistics (year and month of the run, not of the
    sales) and the raw-zone year; ``run_ts`` is the single audit timestamp
    written on every stored row the run touches.
    """

    run_date: dt.date
    run_ts: dt.datetime
    departments: tuple[str, ...] = field(default=TARGET_DEPARTMENTS)

    @property
    def year(self) -> int:
        return self.run_date.year

    @property
    def month(self) -> int:
        return self.run_date.month

    @property
    def period(self) -> tuple[int, int]:
        return (self.run_date.year, self.run_date.month)

    @staticmethod
    def of(run_date: str | dt.date, run_ts: str | dt.datetime | None = None,
           departments: tuple[str, ...] = TARGET_DEPARTMENTS) -> "RunParams":
        if isinstance(run_date, str):
            run_date = dt.date.fromisoformat(run_date)
        if run_ts is None:
            run_ts = dt.datetime.combine(run_date, dt.time(6, 0))
        elif isinstance(run_ts, str):
            run_ts = dt.datetime.fromisoformat(run_ts)
        return RunParams(run_date, run_ts, tuple(departments))


def previous_month(year: int, month: int) -> tuple[int, int]:
    """Calendar month before (year, month); January wraps to December."""
    return (year - 1, 12) if month == 1 else (year, month - 1)
