-- uses: unit_stay_outcomes
WITH scoped AS (
    SELECT 'all' AS scope, * FROM unit_stay_outcomes
    UNION ALL
    SELECT 'published', * FROM unit_stay_outcomes WHERE in_scope
), ended AS (
    SELECT *, list_position(['a_ap', 'b_lsc', 'c_lscpd'], sortie_det) AS exit_no
    FROM scoped
    WHERE year(dt_fin_red) < 9000
), counted AS (
    SELECT
        scope, lc_sas, nm_ecrou_init, dt_deb_sas AS on_date,
        unnest(['a1', if(ap_in, 'a2', 'a3')]) AS metric
    FROM scoped
    UNION ALL
    SELECT scope, lc_sas, nm_ecrou_init, dt_fin_red, 'b1' FROM ended
    UNION ALL
    SELECT scope, lc_sas, nm_ecrou_init, dt_fin_red, unnest(['b2', 'd' || exit_no])
    FROM ended WHERE sdef_sas
    UNION ALL
    SELECT scope, lc_sas, nm_ecrou_init, dt_fin_red, unnest(['b3', 'c' || exit_no])
    FROM ended WHERE sdef_sas AND NOT ap_in
    UNION ALL
    SELECT scope, lc_sas, nm_ecrou_init, dt_mex_ap, 'e1' FROM scoped WHERE ap_while AND NOT ap_in
    UNION ALL
    SELECT scope, lc_sas, nm_ecrou_init, dt_mex_ap, 'e2' FROM scoped WHERE ap_out AND NOT ap_in
)
SELECT
    scope, lc_sas, metric, year(on_date)::INT AS annee, month(on_date)::INT AS mois,
    count(DISTINCT nm_ecrou_init) AS n_files
FROM counted
WHERE metric IS NOT NULL
GROUP BY ALL
