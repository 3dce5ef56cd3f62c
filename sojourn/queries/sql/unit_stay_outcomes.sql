-- uses: unit_exits, unit_lsc_files, automatic_release_grants
WITH facts AS (
    SELECT
        s.*,
        sortie_def_sas IS TRUE AS sdef_sas,
        ap_sortie_sas IS TRUE AS ap_sortie_sas,
        nm_ecrou_init IN (SELECT nm_ecrou_init FROM automatic_release_grants) AS granted,
        s.lsc OR e.lsc OR nm_ecrou_init IN (SELECT nm_ecrou_init FROM unit_lsc_files) AS supervised
    FROM unit_stays s
    LEFT JOIN unit_exits e USING (nm_ecrou_init)
), typed AS (
    SELECT
        *,
        CASE WHEN sdef_sas AND granted THEN 'c_lscpd' WHEN supervised THEN 'b_lsc'
             WHEN ap_sortie_sas THEN 'a_ap' END AS sortie_det
    FROM facts
)
SELECT
    nm_ecrou_init, cd_etablissement, lc_sas, dt_deb_sas, dt_fin_sas,
    if(sdef_sas AND sortie_det IS NOT NULL
       AND dt_mex_ap BETWEEN dt_deb_sas AND coalesce(dt_fin_sas, 'infinity'::DATE),
       dt_mex_ap, dt_fin_sas) AS dt_fin_red,
    dt_mex_ap, ap_in, ap_while, ap_out, sdef_sas, ap_sortie_sas,
    (sortie_det = 'c_lscpd') IS TRUE AS top_lscpd_red,
    (sortie_det = 'b_lsc') IS TRUE AS top_lsc_red,
    sortie_det,
    NOT entree_place_sl AND NOT ap_in AS in_scope
FROM typed
