"""Monthly flows into and out of pre-release units, and the report that publishes them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import FILE, UNIT
from sojourn.functions.dates import end_date_or_null, french_date_text
from sojourn.functions.logic import all_not_null, recode
from sojourn.functions.text import title_case
from sojourn.operators.tabulate import count_distinct_by_month, pivot_months
from sojourn.settings import Settings

# Maps each metric to the date on which a stay is counted and the predicate that selects stays.
METRICS = {
    "a1": ("entry", "true"),
    "a2": ("entry", "ap_in"),
    "a3": ("entry", "NOT ap_in"),
    "b1": ("exit", "true"),
    "b2": ("exit", "sdef_sas"),
    "b3": ("exit", "sdef_sas AND NOT ap_in"),
    "c1": ("exit", "sdef_sas AND NOT ap_in AND sortie_det = 'a_ap'"),
    "c2": ("exit", "sdef_sas AND NOT ap_in AND sortie_det = 'b_lsc'"),
    "c3": ("exit", "sdef_sas AND NOT ap_in AND sortie_det = 'c_lscpd'"),
    "d1": ("exit", "sdef_sas AND sortie_det = 'a_ap'"),
    "d2": ("exit", "sdef_sas AND sortie_det = 'b_lsc'"),
    "d3": ("exit", "sdef_sas AND sortie_det = 'c_lscpd'"),
    "e1": ("execution", "ap_while AND NOT ap_in"),
    "e2": ("execution", "ap_out AND NOT ap_in"),
}

# The metrics that the report publishes, with their row labels.
REPORT_LABELS = {
    "a1": "1 - Nouveaux entrants en SAS",
    "b1": "2 - Sortants de SAS",
    "b2": "2.1 - sortants de détention, tous",
    "d1": "2.1.1 - sortie aménagement de peine",
    "d2": "2.1.2 - sortie LSC classique",
    "d3": "2.1.3 - sortie LSC de plein droit",
}

NATIONAL_LABEL = "France entière"


def _metric_dates() -> dict[str, Column]:
    dates = {
        "entry": F.col("dt_deb_sas"),
        "exit": end_date_or_null("dt_fin_red"),
        "execution": F.col("dt_mex_ap"),
    }
    return {
        metric: F.when(F.expr(cond), dates[event])
        for metric, (event, cond) in METRICS.items()
    }


def monthly_flows(outcomes: DataFrame) -> DataFrame:
    """Count distinct files per unit, metric and month, for the ``all`` and ``published`` scopes."""
    scopes = F.expr("IF(in_scope, array('all', 'published'), array('all'))")
    scoped = outcomes.withColumn("scope", F.explode(scopes))
    counts = count_distinct_by_month(
        scoped, ["scope", UNIT], FILE, "metric", _metric_dates()
    )
    return counts.withColumnRenamed("n", "n_files")


def build_flow_report(flows: DataFrame, settings: Settings) -> DataFrame:
    """Build the report table: six labelled rows per active unit and nationally, pivoted by month.

    The national rows sum the units, so a file that stayed in two units counts twice.
    """
    reported_flows = (
        flows.filter("scope = 'published'")
        .filter(F.col("metric").isin(*REPORT_LABELS))
        .filter(F.col("annee") == settings.report_year)
        .filter(F.col("mois").isin(*settings.report_months))
    )
    # Explode each count across all of its unit's rows and the national rows to keep all-zero rows.
    report_rows = (
        reported_flows.withColumn("line", F.explode(F.lit(list(REPORT_LABELS))))
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .withColumns(
            {
                UNIT: F.when(F.col("is_total"), NATIONAL_LABEL).otherwise(F.col(UNIT)),
                "effectifs": recode("line", REPORT_LABELS),
            }
        )
    )
    metric_count = F.expr("IF(metric = line, n_files, 0)")
    return pivot_months(
        report_rows,
        ["is_total", UNIT, "effectifs"],
        metric_count,
        settings.report_months,
    )


def build_report_labels(units: DataFrame, extraction_date: date) -> DataFrame:
    """Build the names and French-formatted dates for each unit's table heading in the report."""
    name = F.col(UNIT)
    short_name = F.when(name.startswith("SAS "), title_case(F.substr(name, F.lit(5))))
    return (
        units.filter(all_not_null(UNIT))
        .groupBy(UNIT)
        .agg(F.min("d_app").alias("since"))
        .select(
            UNIT,
            F.coalesce(short_name, name).alias("short_name"),
            F.replace(title_case(name), F.lit("Sas "), F.lit("SAS du CP de ")).alias(
                "long_name"
            ),
            french_date_text("since").alias("since_text"),
            french_date_text(F.lit(extraction_date.replace(day=1))).alias("as_of_text"),
        )
    )
