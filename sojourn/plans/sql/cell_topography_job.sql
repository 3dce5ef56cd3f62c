-- uses: cell_categories
WITH dated AS (
    SELECT *, if(year(lag(date_fin) OVER w) < 9000, lag(date_fin) OVER w, date_debut) AS state_date
    FROM cell_categories
    WINDOW w AS (PARTITION BY id_ugc ORDER BY date_debut, id_ugc_histo)
), collapsed AS (
    SELECT
        min(id_ugc_histo) AS id_ugc_histo, id_ugc, min(state_date) AS date_situ_ugc, lc_code,
        capa_theo, capa_ope, fl_indisp, fl_hors_capa, cd_categ_admin_red, cd_categ_admin_quartier,
        cd_categ_admin_place, cd_categ_admin_detenu, cd_etablissement, flag_validite
    FROM dated
    WHERE cd_categ_admin_red IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, lc_etab, lc_disp, dt_fermeture
FROM (SELECT *, count(*) OVER (PARTITION BY id_ugc) AS n FROM collapsed) c
JOIN facility_reference USING (cd_etablissement)
