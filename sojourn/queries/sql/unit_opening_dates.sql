-- uses: unit_list, unit_cells
WITH declared AS (
    SELECT
        cd_etab_rat AS cd_etablissement, min(coalesce(dt_ouverture, d_app)) AS dt_declared,
        bool_or(neuve) AS neuve
    FROM unit_list
    GROUP BY ALL
), seen AS (
    SELECT cd_etablissement, min(dt_debut_situ_penit)::DATE AS dt_first_seen
    FROM custody_history
    WHERE starts_with(cd_categ_admin, 'SAS')
    GROUP BY ALL
)
SELECT
    cd_etablissement, declared.cd_etablissement IS NOT NULL AS registered, dt_declared,
    dt_first_seen, coalesce(dt_declared, dt_first_seen) AS dt_opening, neuve
FROM (SELECT cd_etablissement FROM declared UNION SELECT cd_etablissement FROM unit_cells)
LEFT JOIN declared USING (cd_etablissement)
LEFT JOIN seen USING (cd_etablissement)
WHERE cd_etablissement NOT IN ('NA', '(ND)', '(NF)', '(NR)')
