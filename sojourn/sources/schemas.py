"""Expected schemas of the thirteen extracts, and validation of input data against them."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "custody_history": _schema(
        id_situ_penit=LONG,
        nm_ecrou_init=TEXT,
        nm_ecrou_courant=TEXT,
        dt_debut_situ_penit=TIMESTAMP,
        dt_fin_situ_penit=TIMESTAMP,
        cd_etablissement=TEXT,
        id_ugc_ref=LONG,
        id_ugc_ref_histo=LONG,
        cd_categ_admin=TEXT,
        top_ecroue=INT,
        top_heberge=INT,
        top_sortie_def=TEXT,
        top_evade=TEXT,
        top_lsc=TEXT,
        cd_motif_hebergement=TEXT,
        cd_type_amenagement=TEXT,
        cd_amenagement_peine=TEXT,
        cd_statut_semi_liberte=TEXT,
        fl_statut_semi_liberte=TEXT,
        dt_debut_exec=DATE,
        dt_suspsl=DATE,
        dt_modification=TIMESTAMP,
    ),
    "sentence_history": _schema(
        id_situ_penale=LONG,
        tp_source=TEXT,
        nm_ecrou_init=TEXT,
        dt_debut_situ_penale=DATE,
        dt_fin_situ_penale=DATE,
        cd_cp_globale=TEXT,
        cd_cp_glo_man=TEXT,
        cd_cp_detail=TEXT,
        dt_libe_prev=DATE,
        qtm_ferme_tacc_a=TEXT,
        qtm_ferme_tacc_m=TEXT,
        qtm_ferme_tacc_s=TEXT,
        qtm_ferme_tacc_j=TEXT,
    ),
    "movements": _schema(
        id_mouvement=LONG,
        tp_source=TEXT,
        nm_ecrou_init=TEXT,
        dt_mouvement_reel=TIMESTAMP,
        cd_type_mouvement=TEXT,
        cd_nature_mouvement=TEXT,
        cd_motif_mouvement=TEXT,
        top_lsc=TEXT,
        dt_modification=TIMESTAMP,
    ),
    "custody_start": _schema(nm_ecrou_init=TEXT, dt_ecrou_initial=TIMESTAMP),
    "cells": _schema(
        id_ugc_histo=LONG,
        id_ugc=LONG,
        cd_etablissement=TEXT,
        lc_code=TEXT,
        cd_type_hebergement=TEXT,
        cd_type_quartier=TEXT,
        type_quartier=TEXT,
        cd_categ_admin=TEXT,
        statut_ugc=TEXT,
        flag_validite=TEXT,
        date_debut=DATE,
        date_fin=DATE,
        capa_theo=INT,
        capa_ope=INT,
        fl_sl=INT,
        fl_femme=INT,
        fl_mineur=INT,
        dt_modification=TIMESTAMP,
    ),
    "lscpd_register": _schema(
        nom_fichier=TEXT,
        nm_ecrou_init=TEXT,
        prononce=TEXT,
        prononce_date=DATE,
        prononce_code_etab=TEXT,
        regime=TEXT,
        regime_detail=TEXT,
        date_debut=DATE,
        date_fin=DATE,
    ),
    "leave_requests": _schema(
        id_permission=LONG,
        nm_ecrou_init=TEXT,
        dt_demande=DATE,
        cd_motif_permission=TEXT,
        cd_decision=TEXT,
        dt_decision=DATE,
        dt_sortie=TIMESTAMP,
        dt_retour=TIMESTAMP,
        dt_modification=TIMESTAMP,
    ),
    "facility_history": _schema(
        cd_etablissement=TEXT,
        type_etab=TEXT,
        lc_etab=TEXT,
        lc_disp=TEXT,
        dt_fermeture=DATE,
        dt_disp=DATE,
    ),
    "capacity_history": _schema(
        cd_etablissement=TEXT,
        dt_mois=INT,
        places_theo_f=INT,
        places_ope_min=INT,
        places_sl=INT,
    ),
    "structures": _schema(
        id_structure=LONG,
        nm_type_structure=INT,
        lb_structure_1=TEXT,
        lb_structure_2=TEXT,
        lc_structure=TEXT,
        cd_orig_structure=TEXT,
        nm_structure=TEXT,
        dt_application=DATE,
        id_structure_rattach=LONG,
        cd_orig_structure_rattach=TEXT,
        nm_structure_rattach=TEXT,
    ),
    "unit_followup": _schema(
        cd_etab_sas=TEXT,
        dt_ouverture=DATE,
        operation=TEXT,
        places_prevues=INT,
        places_prevues_sas=TEXT,
        qsl=INT,
    ),
    "category_parameters": _schema(
        id_categ_admin=LONG,
        cd_categ_admin=TEXT,
        lb_categ_admin=TEXT,
        cd_type_quartier=TEXT,
        fl_smpr=INT,
    ),
    "court_map": _schema(n_calc=TEXT, n_calc_tgi=TEXT, lb_tgi=TEXT, distance_km=TEXT),
}

# Extracts with no free-text columns, so their delimited files have no multiline records.
CODES_ONLY = frozenset(
    {
        "custody_history",
        "sentence_history",
        "movements",
        "custody_start",
        "leave_requests",
    }
)

# Input types that can be cast losslessly to each expected type.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "timestamp_ntz": {"timestamp", "date"},
}


class SchemaError(ValueError):
    """An input is missing, lacks an expected column or has an incompatible column type."""


def validate_schema(source: str, expected: StructType, actual: StructType) -> None:
    """Raise on missing columns or incompatible types. Ignores name case and extra columns."""
    dtypes = {field.name.lower(): field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in dtypes:
            errors.append(f"column {field.name} is missing")
        elif dtypes[field.name] not in {
            expected_type,
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        }:
            errors.append(
                f"column {field.name} is {dtypes[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
