WITH states AS (
    SELECT
        nm_ecrou_init, dt_debut_situ_penit AS began,
        min({id: id_situ_penit, facility: cd_etablissement, category: cd_categ_admin}) AS earliest,
        max({id: id_situ_penit, facility: cd_etablissement, category: cd_categ_admin}) AS latest
    FROM custody_history
    GROUP BY ALL
)
SELECT
    id_mouvement, m.nm_ecrou_init,
    b.latest.id AS before_id, b.latest.facility AS before_facility,
    b.latest.category AS before_category,
    a.earliest.id AS after_id, a.earliest.facility AS after_facility,
    a.earliest.category AS after_category
FROM (
    SELECT DISTINCT * FROM movements
    WHERE nm_ecrou_init IS NOT NULL AND dt_mouvement_reel IS NOT NULL
) m
ASOF LEFT JOIN states b ON b.nm_ecrou_init = m.nm_ecrou_init AND b.began <= dt_mouvement_reel
ASOF LEFT JOIN states a ON a.nm_ecrou_init = m.nm_ecrou_init AND a.began > dt_mouvement_reel
