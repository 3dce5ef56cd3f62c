-- uses: courts
WITH used AS (
    SELECT 'sentence_start' AS link, nm_ecrou_init AS code,
        nm_ecrou_init IN (SELECT nm_ecrou_init FROM custody_start) AS found
    FROM sentence_history
    UNION ALL
    SELECT 'movement_custody', nm_ecrou_init,
        nm_ecrou_init IN (SELECT nm_ecrou_init FROM custody_history)
    FROM movements
    UNION ALL
    SELECT 'custody_cell', if(id_ugc_ref > -3, id_ugc_ref::VARCHAR, NULL),
        id_ugc_ref IN (SELECT id_ugc FROM cells)
    FROM custody_history
    UNION ALL
    SELECT 'custody_facility', cd_etablissement,
        cd_etablissement IN (SELECT cd_etablissement FROM facility_history)
    FROM custody_history
    UNION ALL
    SELECT 'cell_facility', cd_etablissement,
        cd_etablissement IN (SELECT cd_etablissement FROM facility_history)
    FROM cells
    UNION ALL
    SELECT 'custody_court', cd_etablissement,
        cd_etablissement IN (SELECT cd_etablissement FROM courts)
    FROM custody_history
), links AS (
    SELECT unnest(['sentence_start', 'movement_custody', 'custody_cell', 'custody_facility',
                   'cell_facility', 'custody_court']) AS link
)
SELECT
    link,
    count(known) AS n_rows,
    count(*) FILTER (NOT known) AS n_unknown,
    count(*) FILTER (known AND found IS NOT TRUE) AS n_orphans,
    count(DISTINCT code) FILTER (known AND found IS NOT TRUE) AS n_orphan_keys
FROM links
LEFT JOIN (
    SELECT *, (code NOT IN ('NA', '(ND)', '(NF)', '(NR)')) IS TRUE AS known FROM used
) USING (link)
GROUP BY link
