"""The register of hearings on automatic early release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import FACILITY, FILE
from sojourn.functions.logic import first_match, all_not_null
from sojourn.operators.grouping import Grouping
from sojourn.operators.scans import group_min
from sojourn.sources.extracts import REGISTER_EXPORT_PREFIX


def get_latest_export(register: DataFrame) -> DataFrame:
    """Return the rows of the latest export, a full snapshot that supersedes earlier ones."""
    filename = F.col("nom_fichier")
    latest_filename = register.filter(filename.startswith(REGISTER_EXPORT_PREFIX)).agg(
        F.max(filename)
    )
    return register.filter(filename == latest_filename.scalar())


def _is_granted() -> Column:
    return F.col("prononce") == "Accordé"


def automatic_release_grants(register: DataFrame) -> DataFrame:
    """Return granted decisions, with their regime recoded as an adjustment type."""
    adjustment = first_match(
        ("regime LIKE 'DDSE%'", "DDSE"),
        ("regime LIKE 'Libération%'", "LC"),
        (
            "regime LIKE 'Placement%'",
            F.expr("IF(regime_detail <> 'Hébergé', 'PE_NHEB', 'PE_HEB')"),
        ),
        ("regime LIKE 'Semi%'", "SL"),
        default="NA",
    )
    return (
        get_latest_export(register)
        .filter(_is_granted())
        .select(
            "nom_fichier",
            FILE,
            F.col("prononce_code_etab").alias(FACILITY),
            "prononce_date",
            "date_debut",
            "date_fin",
            adjustment.alias("amenagement"),
        )
    )


def hearings_before_grant(register: DataFrame) -> DataFrame:
    """Count files by outcome and number of hearings, up to and including any first grant."""
    hearings = (
        get_latest_export(register)
        .filter(all_not_null(FILE, "prononce_date"))
        .groupBy(FILE, "prononce_date")
        .agg(F.bool_or(_is_granted()).alias("granted"))
    )
    # Group size is bounded: a file has at most one hearing per calendar day.
    first_grant = group_min(F.expr("IF(granted, prononce_date, NULL)"))
    per_file = (
        Grouping.bounded(FILE)
        .scan(hearings, first_grant=first_grant)
        .filter("first_grant IS NULL OR prononce_date <= first_grant")
        .groupBy(FILE, F.expr("first_grant IS NOT NULL AS was_granted"))
        .agg(
            F.expr("int(count(*)) AS n_hearings"),
            F.expr("datediff(max(prononce_date), min(prononce_date)) AS days"),
        )
    )
    return per_file.groupBy("was_granted", "n_hearings").agg(
        F.count("*").alias("n_files"), F.avg("days").alias("mean_days")
    )
