-- uses: person_days, custody_adjustments
WITH observed AS (
    SELECT nm_ecrou_init, cd_etablissement, k::INT AS at_month, on_date + to_months(k::INT) AS seen
    FROM (
        FROM person_days WHERE in_unit
        QUALIFY row_number() OVER (PARTITION BY nm_ecrou_init ORDER BY on_date) = 1
    ), generate_series(0, 24) AS months (k)
    WHERE seen <= DATE '2023-10-01'
), placed AS (
    SELECT
        o.*,
        CASE WHEN top_sortie_def = '1' THEN 'released'
             WHEN top_evade = '1' THEN 'escaped'
             WHEN amenagement IS NOT NULL THEN 'adjusted'
             WHEN id_situ_penit IN (SELECT id_situ_penit FROM unit_rows) THEN 'unit'
             ELSE 'ordinary' END AS to_state
    FROM observed o
    JOIN distinct_custody c ON c.nm_ecrou_init = o.nm_ecrou_init AND dt_debut_situ_penit::DATE <= seen
    LEFT JOIN custody_adjustments USING (id_situ_penit)
    QUALIFY row_number() OVER (
        PARTITION BY o.nm_ecrou_init, at_month ORDER BY dt_debut_situ_penit DESC, id_situ_penit DESC) = 1
)
SELECT
    cd_etablissement, at_month, from_state, to_state, count(*) AS n_files,
    count(*) / sum(count(*)) OVER (PARTITION BY cd_etablissement, at_month) AS share
FROM (SELECT *, lag(to_state) OVER (PARTITION BY nm_ecrou_init ORDER BY at_month) AS from_state FROM placed)
WHERE at_month > 0
GROUP BY cd_etablissement, at_month, from_state, to_state
