-- uses: cell_places
WITH based AS (
    SELECT
        *,
        CASE WHEN fl_epsn THEN 'MA/QMA'
             WHEN cd_type_quartier_red = 'AUT'
             THEN coalesce(ward_facility, cd_type_quartier, ward_label, 'AUT')
             ELSE cd_type_quartier_red END AS base,
        regexp_extract(base, '^(MA|MC|CD|CSL|CPA)') AS stem
    FROM cell_repair
    JOIN cell_wards USING (id_ugc_histo)
    JOIN cell_places USING (id_ugc_histo)
)
SELECT
    id_ugc_histo, id_ugc, cd_etablissement, date_debut, date_fin, lc_code, flag_validite,
    capa_theo, capa_ope, fl_indisp, fl_hors_capa, cd_categ_admin,
    CASE WHEN stem = '' THEN base WHEN type_etab = 'CP' THEN 'Q' || right(stem, 2) ELSE stem END
        AS cd_categ_admin_quartier,
    cd_categ_admin_place,
    cd_categ_admin_detenu,
    cd_categ_admin_quartier || '_' || cd_categ_admin_place || '_' || cd_categ_admin_detenu
        AS cd_categ_admin_red
FROM based
