-- uses: distinct_custody, unit_cells
WITH by_cell AS (
    SELECT id_situ_penit, lc_sas, bool_or(sas_sl) AS cell_sl
    FROM distinct_custody h
    JOIN unit_cells c ON id_ugc = id_ugc_ref AND c.cd_etablissement = h.cd_etablissement
    GROUP BY ALL
), by_category AS (
    SELECT DISTINCT
        id_situ_penit, lc_sas,
        (cd_etablissement NOT IN ('07200202', '07500505')
         AND (cd_categ_admin LIKE 'SASSL%' OR cd_categ_admin LIKE '%QCPASL%'
              OR id_ugc_ref IN (SELECT id_ugc FROM unit_cells WHERE sas_sl))) IS TRUE AS category_sl
    FROM distinct_custody
    JOIN unit_list ON cd_etab_rat = cd_etablissement
    WHERE dt_debut_situ_penit > (SELECT min(d_app)::TIMESTAMP FROM unit_list)
      AND (cd_categ_admin LIKE 'SAS%' OR (cd_categ_admin LIKE 'QCPA%'
           AND cd_etablissement IN ('07200202', '07300303', '07400404', '07500505')))
)
SELECT
    id_situ_penit, lc_sas, nm_ecrou_init, cd_etablissement,
    cell_sl IS NOT NULL AS by_cell,
    category_sl IS NOT NULL AS by_category,
    coalesce(cell_sl, category_sl) AS sas_sl,
    (row_number() OVER (stay ORDER BY dt_debut_situ_penit, id_situ_penit))::INT AS rang_sas,
    (row_number() OVER (stay ORDER BY dt_debut_situ_penit DESC, id_situ_penit DESC))::INT
        AS rang_sas_inv,
    (min(dt_debut_situ_penit) OVER (PARTITION BY nm_ecrou_init))::DATE AS min_dt,
    (max(dt_fin_situ_penit) OVER (PARTITION BY nm_ecrou_init))::DATE AS max_dt
FROM (SELECT * FROM by_cell FULL JOIN by_category USING (id_situ_penit, lc_sas))
JOIN distinct_custody USING (id_situ_penit)
WHERE lc_sas IS NOT NULL AND nm_ecrou_init IS NOT NULL
WINDOW stay AS (PARTITION BY nm_ecrou_init, lc_sas)
