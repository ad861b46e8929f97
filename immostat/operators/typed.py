"""Typed sale rows: every raw line converted to the declared sale layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat import schemas
from immostat.functions import parse_integer, parse_sale_date
from immostat.functions.parsing import plain_decimal_text
from immostat.operators.merge import run_timestamp


def decimal_text(c: str, precision: int, scale: int) -> Column:
    """Decimal text (comma or dot) rounded half away from zero to ``scale``; NULL if unreadable or too large."""
    # The cast reads the text exactly and rounds half up (away from zero) to the scale.
    return F.btrim(plain_decimal_text(c), F.lit(" \t\n\x0b\f\r")).try_cast(f"decimal({precision},{scale})")


def typed_sales(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One typed row per raw line, repeats kept, nothing filtered.

    Dates are day/month/four-digit year, numbers are read exactly as decimals
    and rounded half away from zero to their scale, the unit price divides the
    typed price by the typed area; any value that does not fit its type is NULL.
    """
    d = parse_sale_date("date_mutation")
    price = decimal_text("valeur_fonciere", 15, 2)
    area = decimal_text("surface_reelle_bati", 10, 2)
    out = raw.select(
        d.alias("date_mutation"),
        "nature_mutation",
        price.alias("valeur_fonciere"),
        "adresse_numero",
        "adresse_nom_voie",
        "code_postal",
        "nom_commune",
        "code_departement",
        "code_commune",
        "type_local",
        area.alias("surface_reelle_bati"),
        parse_integer("nombre_pieces_principales").alias("nombre_pieces_principales"),
        decimal_text("longitude", 10, 6).alias("longitude"),
        decimal_text("latitude", 10, 6).alias("latitude"),
        F.when(area != 0, F.round(F.try_divide(price, area), 2)).try_cast("decimal(10,2)").alias("prix_m2"),
        F.year(d).cast("int").alias("annee_mutation"),
        F.month(d).cast("int").alias("mois_mutation"),
        run_timestamp(run_ts).alias("created_at"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TYPED_SALES_SCHEMA.fields])
