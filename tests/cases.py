"""Builders for test studies that are small enough to verify by hand."""

from sojourn import Extracts, Settings, Study
from sojourn.domain.terms import FILE
from sojourn.sources.schemas import SCHEMAS
from tests.build import make_custody_state, make_extract, make_release

OPEN_END_DATE = "9999-12-31"
SITE = "07900001"


def make_study(spark, settings=None, **records) -> Study:
    tables = {
        name: make_extract(spark, name, *records.get(name, ())) for name in SCHEMAS
    }
    return Study(Extracts(spark, **tables), settings or Settings())


def make_sentence(row_id, file_id, start, planned_release, years, end=OPEN_END_DATE):
    length = {f"qtm_ferme_tacc_{unit}": "0" for unit in "msj"} | {
        "qtm_ferme_tacc_a": str(years)
    }
    dates = {
        "dt_debut_situ_penale": start,
        "dt_fin_situ_penale": end,
        "dt_libe_prev": planned_release,
    }
    return (
        {"id_situ_penale": row_id, "tp_source": "GENESIS", FILE: file_id}
        | dates
        | length
    )


def make_cell(row_id, cell_id, start="2014-01-01", **overrides):
    version = {"id_ugc_histo": row_id, "id_ugc": cell_id, "date_debut": start}
    return version | {"cd_etablissement": SITE, "flag_validite": "Y"} | overrides


def make_followup_study(spark, settings=None, **extra_records) -> Study:
    """Build a study with three one-year sentences from January 2020.

    A fourth sentence has interrupted eligibility.
    """
    file_ids = ["tagged", "paroled", "served", "twice"]
    records = {
        "sentence_history": [
            *(
                make_sentence(i, file_id, "2020-01-01", "2020-12-30", 1)
                for i, file_id in enumerate(file_ids[:3])
            ),
            make_sentence(4, "twice", "2020-01-01", "2020-12-30", 1, end="2020-03-01"),
            make_sentence(5, "twice", "2020-03-02", "2030-01-01", 10, end="2020-06-01"),
            make_sentence(6, "twice", "2020-06-02", "2020-12-30", 1),
            make_sentence(7, "latest", "2023-10-01", None, 1),
        ],
        "movements": [
            make_release(1, "tagged", "2020-12-30"),
            make_release(2, "paroled", "2020-09-15", "LC"),
            make_release(3, "served", "2020-11-01", "LCTRT"),
            make_release(4, "twice", "2020-12-30"),
        ],
        "custody_start": [
            {FILE: file_id, "dt_ecrou_initial": "2020-01-01"} for file_id in file_ids
        ],
        "custody_history": [
            make_custody_state(1, "tagged", "2020-01-01", "2020-12-30"),
            make_custody_state(
                2, "tagged", "2020-12-31", OPEN_END_DATE, cd_motif_hebergement="PSE"
            ),
            make_custody_state(
                3, "served", "2020-01-01", "2020-05-01", **cell_location(1)
            ),
            make_custody_state(
                4, "served", "2020-05-02", "2020-11-01", **cell_location(2)
            ),
        ],
    }
    return make_study(spark, settings, **records, **extra_records)


def cell_location(cell_id: int) -> dict:
    return {"id_ugc_ref": cell_id, "cd_etablissement": SITE}


def make_unit(
    name: str, facility: str, start: str | None, number: str | None = None
) -> dict:
    """Build a ``structures`` record for a pre-release unit."""
    unit = {"nm_type_structure": 3729, "cd_orig_structure": "1", "nm_structure": number}
    parent = {
        "cd_orig_structure_rattach": facility[1:3],
        "nm_structure_rattach": facility[3:],
    }
    return unit | parent | {"lc_structure": name, "dt_application": start}


UNIT_RECORDS = {
    "structures": [make_unit("SAS TEST", SITE, "2022-01-01")],
    "cells": [make_cell(1, 1, type_quartier="SAS")],
}
