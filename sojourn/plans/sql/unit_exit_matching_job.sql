-- uses: unit_stay_outcomes
WITH exits AS (
    SELECT
        s.*, h.id_situ_penit AS exit_id, a.lsc AS lsc_at_exit,
        (top_sortie_def = '1' OR (amenagement IS NOT NULL AND top_evade = '0')) IS TRUE AS sdef_sas,
        sdef_sas AND amenagement IS NOT NULL AS ap_sortie_sas
    FROM unit_stays s
    LEFT JOIN distinct_custody h ON h.nm_ecrou_init = s.nm_ecrou_init
        AND dt_debut_situ_penit::DATE > if(year(dt_fin_sas) < 9000, dt_fin_sas, NULL)
    LEFT JOIN adjustments_in_force a USING (id_situ_penit)
    QUALIFY row_number() OVER (PARTITION BY s.nm_ecrou_init, s.cd_etablissement, lc_sas
                               ORDER BY dt_debut_situ_penit, h.id_situ_penit) = 1
), typed AS (
    SELECT
        *,
        CASE WHEN sdef_sas AND EXISTS (
                 FROM automatic_release_grants g
                 WHERE g.nm_ecrou_init = e.nm_ecrou_init AND g.cd_etablissement = e.cd_etablissement
             ) THEN 'c_lscpd'
             WHEN lsc OR lsc_at_exit OR EXISTS (
                 FROM movements m
                 WHERE m.nm_ecrou_init = e.nm_ecrou_init AND top_lsc = '1' AND (
                     dt_mouvement_reel::DATE = dt_mex_ap OR dt_mouvement_reel::DATE
                         BETWEEN dt_deb_sas AND coalesce(dt_fin_sas, 'infinity'::DATE))
             ) THEN 'b_lsc'
             WHEN ap_sortie_sas THEN 'a_ap' END AS sortie_det
    FROM exits e
), ended AS (
    SELECT
        *,
        if(sdef_sas AND sortie_det IS NOT NULL
           AND dt_mex_ap BETWEEN dt_deb_sas AND coalesce(dt_fin_sas, 'infinity'::DATE),
           dt_mex_ap, dt_fin_sas) AS dt_fin_red
    FROM typed
)
SELECT
    nm_ecrou_init, cd_etablissement, lc_sas, e.dt_deb_sas, e.dt_fin_sas, exit_id, e.sdef_sas,
    e.ap_sortie_sas, (e.sortie_det = 'c_lscpd') IS TRUE AS top_lscpd_red,
    (e.sortie_det = 'b_lsc') IS TRUE AS top_lsc_red, e.sortie_det, e.dt_fin_red, in_scope,
    e.sdef_sas <> o.sdef_sas OR e.sortie_det IS DISTINCT FROM o.sortie_det
        OR e.dt_fin_red IS DISTINCT FROM o.dt_fin_red AS changed
FROM ended e
JOIN unit_stay_outcomes o USING (nm_ecrou_init, cd_etablissement, lc_sas)
