-- uses: cell_topography_job
SELECT
    grouping(lc_disp, type_quartier, type_cellule)::INT AS level_id,
    lc_disp, type_quartier, type_cellule,
    count(*) AS n_cells, sum(capa_theo)::BIGINT AS capa_theo, sum(capa_ope)::BIGINT AS capa_ope
FROM (
    SELECT
        *,
        split_part(cd_categ_admin_red, '_', 1) AS type_quartier,
        split_part(cd_categ_admin_red, '_', 2) AS type_cellule
    FROM cell_topography_job
    WHERE flag_validite = 'Y' AND NOT fl_indisp
)
GROUP BY ROLLUP (lc_disp, type_quartier, type_cellule)
HAVING count(*) > 0
