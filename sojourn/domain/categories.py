"""Rebuild a cell's category (e.g. ``QMA_NORM_H``) from its ward, place type and occupant type.

The recorded category is unreliable, so each of the three components is derived from the facility
type, the cell's accommodation type and keywords that staff enter in its free-text label.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import CELL, FACILITY
from sojourn.functions.logic import first_match, is_true

# (label regex, ward) pairs; the first match wins.
WARD_PATTERNS = (
    ("SAS", "SAS"),
    ("QPA", "CPA/QPA"),
    ("MC", "MC/QMC"),
    ("CD", "CD/QCD"),
    ("MA", "MA/QMA"),
    ("SL", "CSL/QSL"),
    ("SMPR|EPSN|UHSI|UHSA|CNE", "AUT"),
)

# Place types excluded from capacity; their occupants keep an ordinary cell elsewhere.
OUT_OF_CAPACITY = ("DISC", "ISOL", "NURS", "QCP", "QPR", "UDV", "UHSA", "UHSI", "UVF")

# Place types that map directly to their own code, in order of precedence.
CARE_PLACES = ("SMPR", "UHSI", "UHSA", "CNE", "UAT")
SPECIAL_REGIME_PLACES = ("DISC", "ISOL", "NURS", "UVF", "QCP", "QPR", "UDV")

# Maps a ward's code as a standalone facility to its code within a mixed facility.
WARD_CODES = {"MA": "QMA", "MC": "QMC", "CD": "QCD", "CSL": "QSL", "CPA": "QPA"}


def _matches_codes(*codes: str) -> Column:
    """Return whether any of the codes equals the accommodation type or appears in the label."""
    label_matches = F.regexp_like("lc_code", F.lit("|".join(codes)))
    return F.col("cd_type_hebergement").isin(*codes) | label_matches


def with_wards(
    repaired_cells: DataFrame,
    facilities: DataFrame,
    hospital_facilities: tuple[str, ...],
) -> DataFrame:
    """Join the facility columns and add the corrected ward ``cd_type_quartier_red``.

    Out-of-capacity places and the national hospital have no ward (``AUT``). Otherwise, the ward
    comes from the facility type. Mixed facilities (``CP``) fall back to the recorded ward, then
    the label.
    """
    facility_ward = F.expr(
        """CASE type_etab WHEN 'CP' THEN NULL WHEN 'CSL' THEN 'CSL/QSL' WHEN 'EPM' THEN 'EPM'
           ELSE concat(type_etab, '/Q', type_etab) END"""
    )
    label_rules = (
        (F.regexp_like("lc_code", F.lit(pattern)), ward)
        for pattern, ward in WARD_PATTERNS
    )
    derived_cols = {
        "ward_facility": facility_ward,
        "ward_label": first_match(*label_rules),
        "fl_hors_capa": is_true(_matches_codes(*OUT_OF_CAPACITY)),
        "fl_epsn": is_true(
            _matches_codes("EPSN") & F.col(FACILITY).isin(*hospital_facilities)
        ),
    }
    return (
        repaired_cells.join(facilities, FACILITY, "left")
        .withColumns(derived_cols)
        .withColumn(
            "likely_ward", F.coalesce("ward_facility", "cd_type_quartier", "ward_label")
        )
        .withColumn(
            "cd_type_quartier_red",
            F.expr("IF(fl_hors_capa OR fl_epsn, 'AUT', likely_ward)"),
        )
    )


def _place_type() -> Column:
    return first_match(
        (
            _matches_codes("SL")
            | F.expr("cd_type_quartier_red = 'CSL/QSL' OR fl_sl = 1"),
            "SL",
        ),
        ("fl_epsn", "EPSN"),
        *((_matches_codes(code), code) for code in CARE_PLACES),
        ("contains(lc_code, 'CPRO') OR cd_type_hebergement = 'CPUR'", "CPROU"),
        *((_matches_codes(code), code) for code in SPECIAL_REGIME_PLACES),
        ("contains(lc_code, 'QA') OR cd_type_hebergement = 'ARRI'", "ARRI"),
        default="NORM",
    )


def with_place_types(cells_with_wards: DataFrame) -> DataFrame:
    """Add the place type and occupant type columns.

    A cell is not classified as for women or minors if its facility is known never to have had
    such places.
    """
    for_women = (
        "fl_qf IS NOT FALSE AND (fl_femme = 1 OR (fl_qf AND contains(lc_code, 'QF')))"
    )
    for_minors = """fl_qm IS NOT FALSE
        AND (fl_mineur = 1 OR contains(lc_code, 'QM') OR cd_type_quartier_red = 'EPM')"""
    occupant_type = F.expr("concat(IF(for_minors, 'M', ''), IF(for_women, 'F', 'H'))")
    cells_with_place_types = cells_with_wards.withColumns(
        {
            "cd_categ_admin_place": _place_type(),
            "for_women": is_true(for_women),
            "for_minors": is_true(for_minors),
        }
    )
    return cells_with_place_types.withColumn("cd_categ_admin_detenu", occupant_type)


def categorise(cells_with_place_types: DataFrame) -> DataFrame:
    """Return the corrected cell history with the rebuilt category ``cd_categ_admin_red``.

    In the category, out-of-capacity places are assigned to their host ward, and the national
    hospital to the remand ward.
    """
    host_ward = F.expr(
        "IF(fl_epsn, 'MA/QMA', coalesce(likely_ward, cd_type_quartier_red))"
    )
    is_mixed = F.expr("type_etab = 'CP'")
    ward_rules = (
        (
            F.startswith("host_ward", F.lit(code)),
            F.when(is_mixed, mixed_code).otherwise(code),
        )
        for code, mixed_code in WARD_CODES.items()
    )
    category_cols = [
        "cd_categ_admin_quartier",
        "cd_categ_admin_place",
        "cd_categ_admin_detenu",
    ]
    return (
        cells_with_place_types.withColumn("host_ward", host_ward)
        .withColumn(
            "cd_categ_admin_quartier",
            first_match(*ward_rules, default=F.col("host_ward")),
        )
        .select(
            "id_ugc_histo",
            CELL,
            FACILITY,
            "date_debut",
            "date_fin",
            "lc_code",
            "flag_validite",
            "capa_theo",
            "capa_ope",
            "fl_indisp",
            "fl_hors_capa",
            "cd_categ_admin",
            *category_cols,
            F.when(F.isnotnull("host_ward"), F.concat_ws("_", *category_cols)).alias(
                "cd_categ_admin_red"
            ),
        )
    )
