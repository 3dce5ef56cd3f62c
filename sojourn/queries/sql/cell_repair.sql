WITH cleaned AS (
    SELECT DISTINCT
        id_ugc_histo, id_ugc, date_debut, date_fin,
        nullif(nullif(nullif(nullif(
            COLUMNS('^(cd_|lc_code|statut_ugc|flag_validite)'), 'NA'), '(ND)'), '(NF)'), '(NR)'),
        nullif(COLUMNS('^fl_'), 2),
        coalesce(COLUMNS('^capa_'), 0)
    FROM cells
), flagged AS (
    SELECT *, (statut_ugc IN ('AI', 'I') OR ends_with(lc_code, '_F')) IS TRUE AS fl_indisp
    FROM cleaned
)
SELECT
    id_ugc_histo, id_ugc, cd_etablissement, date_debut, date_fin, lc_code, cd_type_hebergement,
    coalesce(
        first_value(cd_type_quartier IGNORE NULLS)
            OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
        last_value(cd_type_quartier IGNORE NULLS) OVER w) AS cd_type_quartier,
    cd_categ_admin, flag_validite,
    greatest(capa_theo, max(capa_ope) OVER (PARTITION BY id_ugc)) AS capa_theo,
    if(fl_indisp, 0, capa_ope) AS capa_ope,
    fl_indisp, fl_sl, fl_femme, fl_mineur
FROM flagged
WINDOW w AS (PARTITION BY id_ugc ORDER BY date_debut, id_ugc_histo)
