-- uses: unit_states
SELECT
    nm_ecrou_init, cd_etablissement, lc_sas,
    min(dt_debut_situ_penit)::DATE - 1 AS dt_deb_sas,
    max(dt_fin_situ_penit)::DATE AS dt_fin_sas,
    coalesce(max(dt_debut_exec), DATE '1900-01-01') AS dt_mex_ap,
    bool_or(lsc) AS lsc,
    bool_or(rang_sas = 1 AND sas_sl) AS entree_place_sl,
    bool_or(rang_sas = 1 AND amenagement = 'SL') IS TRUE AS entree_ap_sl,
    entered_adjusted AS ap_in,
    bool_or(NOT entered_adjusted AND cd_amenagement_peine_2 IS NOT NULL
            AND dt_debut_exec >= min_dt AND dt_debut_exec < max_dt) IS TRUE AS ap_while,
    bool_or(dt_debut_exec >= max_dt) IS TRUE AS ap_out
FROM (
    SELECT
        *,
        bool_or(rang_sas = 1 AND amenagement IS NOT NULL) OVER (PARTITION BY nm_ecrou_init)
            AS entered_adjusted
    FROM unit_states
)
GROUP BY nm_ecrou_init, cd_etablissement, lc_sas, entered_adjusted
