-- uses: followed_cell_states, cell_topography_job
SELECT
    a.*, id_ugc_histo, cd_categ_admin_red,
    CASE WHEN cd_categ_admin_quartier LIKE '%SAS%' THEN 'SAS'
         WHEN cd_categ_admin_quartier LIKE '%QPA%' THEN 'CPA/QPA'
         WHEN cd_categ_admin_quartier LIKE '%SL%' OR cd_categ_admin_place = 'SL' THEN 'CSL/QSL'
         WHEN cd_categ_admin_quartier LIKE '%MC%' THEN 'MC/QMC'
         WHEN cd_categ_admin_quartier LIKE '%CD%' THEN 'CD/QCD'
         WHEN cd_categ_admin_quartier LIKE '%MA%' THEN 'MA/QMA'
         WHEN cd_categ_admin_quartier LIKE '%EPM%' THEN 'EPM'
         WHEN cd_categ_admin_quartier LIKE '%AUT%' THEN 'AUT' END AS cd_quartier_simple
FROM followed_cell_states a
LEFT JOIN cell_topography_job c ON id_ugc = id_ugc_ref
QUALIFY row_number() OVER (
    PARTITION BY id_situ_penit
    ORDER BY c.date_situ_ugc > a.date_situ_ugc, abs(c.date_situ_ugc - a.date_situ_ugc),
             id_ugc_histo DESC) = 1
