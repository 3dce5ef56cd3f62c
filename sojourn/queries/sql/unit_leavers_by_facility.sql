-- uses: unit_stay_outcomes, last_release
SELECT
    cd_etablissement,
    year(dt_leveecr)::INT AS annee,
    count(*) AS n_leavers,
    count(sortie_det) AS n_adjusted,
    count(*) FILTER (sortie_det = 'b_lsc') AS n_lsc,
    count(*) FILTER (sortie_det = 'c_lscpd') AS n_lscpd,
    n_adjusted / n_leavers AS share_adjusted
FROM (
    SELECT * FROM unit_stay_outcomes
    JOIN last_release USING (nm_ecrou_init)
    WHERE dt_deb_sas <= dt_leveecr
    QUALIFY row_number() OVER (
        PARTITION BY nm_ecrou_init ORDER BY dt_deb_sas DESC, cd_etablissement, lc_sas) = 1
)
GROUP BY 1, 2
