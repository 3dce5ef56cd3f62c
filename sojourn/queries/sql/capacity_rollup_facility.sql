-- uses: cell_topography_job
SELECT
    grouping(cd_etablissement, lc_etab, cd_categ_admin_red)::INT AS level_id,
    cd_etablissement, lc_etab, cd_categ_admin_red,
    count(*) AS n_cells, sum(capa_theo)::BIGINT AS capa_theo, sum(capa_ope)::BIGINT AS capa_ope
FROM cell_topography_job
WHERE flag_validite = 'Y' AND NOT fl_indisp
GROUP BY ROLLUP (cd_etablissement, lc_etab, cd_categ_admin_red)
HAVING count(*) > 0
