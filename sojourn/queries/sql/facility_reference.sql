WITH latest AS (
    SELECT
        *,
        dt_fermeture IS NULL OR year(dt_fermeture)
            < (SELECT year(DATE '1899-12-30' + min(dt_mois)) FROM capacity_history) AS too_old
    FROM facility_history
    QUALIFY row_number() OVER (
        PARTITION BY cd_etablissement
        ORDER BY dt_fermeture DESC NULLS LAST, dt_disp DESC NULLS LAST,
                 lc_etab NULLS LAST, type_etab NULLS LAST, lc_disp NULLS LAST) = 1
)
SELECT
    cd_etablissement, type_etab, lc_etab, lc_disp, dt_fermeture,
    if(too_old, NULL, count(*) FILTER (places_theo_f > 0) > 0) AS fl_qf,
    if(too_old, NULL, count(*) FILTER (places_ope_min > 0) > 0) AS fl_qm,
    if(too_old, NULL, count(*) FILTER (places_sl > 0) > 0) AS fl_qsl
FROM latest
LEFT JOIN capacity_history USING (cd_etablissement)
GROUP BY cd_etablissement, type_etab, lc_etab, lc_disp, dt_fermeture, too_old
