"""Layouts of the raw zone and the two stored monthly tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Source columns of a sale line, in file order; all are kept as text.
RAW_COLUMNS: tuple[str, ...] = (
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "adresse_numero",
    "adresse_nom_voie",
    "code_postal",
    "nom_commune",
    "code_departement",
    "code_commune",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "longitude",
    "latitude",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

# Raw zone partition columns: run year and department code (kept as text).
RAW_ZONE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("annee", T.IntegerType()), T.StructField("dept", T.StringType())]
)

MEASURE = T.DecimalType(10, 2)

POSTAL_TABLE = "prix_m2_arrondissement"
MARKET_TABLE = "stats_marche"

POSTAL_KEY: tuple[str, ...] = ("code_postal", "annee", "mois")
MARKET_KEY: tuple[str, ...] = ("annee", "mois")
PERIOD_COLUMNS: tuple[str, ...] = ("annee", "mois")

POSTAL_MEASURES: tuple[str, ...] = (
    "prix_m2_moyen",
    "prix_m2_median",
    "prix_m2_min",
    "prix_m2_max",
    "nb_transactions",
    "surface_moyenne",
)

POSTAL_SCHEMA = T.StructType(
    [
        T.StructField("code_postal", T.StringType(), False),
        T.StructField("arrondissement", T.IntegerType(), False),
        T.StructField("annee", T.IntegerType(), False),
        T.StructField("mois", T.IntegerType(), False),
        T.StructField("prix_m2_moyen", MEASURE),
        T.StructField("prix_m2_median", MEASURE),
        T.StructField("prix_m2_min", MEASURE),
        T.StructField("prix_m2_max", MEASURE),
        T.StructField("nb_transactions", T.IntegerType()),
        T.StructField("surface_moyenne", MEASURE),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

# Market measures replaced by a publish; the trend columns are kept.
MARKET_MEASURES: tuple[str, ...] = (
    "nb_transactions_total",
    "prix_m2_median_paris",
    "prix_m2_moyen_paris",
    "arrdt_plus_cher",
    "arrdt_moins_cher",
    "surface_mediane",
)

TREND_COLUMNS: tuple[str, ...] = (
    "arrdt_plus_hausse",
    "arrdt_plus_baisse",
    "variation_max_pct",
    "variation_min_pct",
    "tendance_moyenne_pct",
)

MARKET_SCHEMA = T.StructType(
    [
        T.StructField("annee", T.IntegerType(), False),
        T.StructField("mois", T.IntegerType(), False),
        T.StructField("nb_transactions_total", T.IntegerType()),
        T.StructField("prix_m2_median_paris", MEASURE),
        T.StructField("prix_m2_moyen_paris", MEASURE),
        T.StructField("arrdt_plus_cher", T.IntegerType()),
        T.StructField("arrdt_moins_cher", T.IntegerType()),
        T.StructField("arrdt_plus_hausse", T.IntegerType()),
        T.StructField("arrdt_plus_baisse", T.IntegerType()),
        T.StructField("variation_max_pct", MEASURE),
        T.StructField("variation_min_pct", MEASURE),
        T.StructField("tendance_moyenne_pct", MEASURE),
        T.StructField("surface_mediane", MEASURE),
        T.StructField("date_calcul", T.TimestampNTZType()),
    ]
)

TREND_SCHEMA = T.StructType([f for f in MARKET_SCHEMA.fields if f.name in TREND_COLUMNS])

TABLE_SCHEMAS = {POSTAL_TABLE: POSTAL_SCHEMA, MARKET_TABLE: MARKET_SCHEMA}
TABLE_KEYS = {POSTAL_TABLE: POSTAL_KEY, MARKET_TABLE: MARKET_KEY}
TABLE_AUDIT = {POSTAL_TABLE: "updated_at", MARKET_TABLE: "date_calcul"}

# Typed sale layout: a declared table of typed lines with unit price and sale month.
TYPED_SALES_SCHEMA = T.StructType(
    [
        T.StructField("date_mutation", T.DateType()),
        T.StructField("nature_mutation", T.StringType()),
        T.StructField("valeur_fonciere", T.DecimalType(15, 2)),
        T.StructField("adresse_numero", T.StringType()),
        T.StructField("adresse_nom_voie", T.StringType()),
        T.StructField("code_postal", T.StringType()),
        T.StructField("nom_commune", T.StringType()),
        T.StructField("code_departement", T.StringType()),
        T.StructField("code_commune", T.StringType()),
        T.StructField("type_local", T.StringType()),
        T.StructField("surface_reelle_bati", MEASURE),
        T.StructField("nombre_pieces_principales", T.IntegerType()),
        T.StructField("longitude", T.DecimalType(10, 6)),
        T.StructField("latitude", T.DecimalType(10, 6)),
        T.StructField("prix_m2", MEASURE),
        T.StructField("annee_mutation", T.IntegerType()),
        T.StructField("mois_mutation", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
