-- uses: unit_stays
SELECT
    nm_ecrou_init,
    count(DISTINCT id_mouvement) AS n_movements,
    min(dt_mouvement_reel)::DATE AS first_date
FROM movements
JOIN unit_stays USING (nm_ecrou_init)
WHERE top_lsc = '1'
  AND (dt_mouvement_reel::DATE BETWEEN dt_deb_sas AND coalesce(dt_fin_sas, 'infinity'::DATE)
       OR dt_mouvement_reel::DATE = dt_mex_ap)
GROUP BY ALL
