-- uses: unit_states
WITH seen AS (
    SELECT 'state' AS basis, lc_sas, nm_ecrou_init, dt_debut_situ_penit::DATE AS on_date
    FROM unit_states
    UNION ALL
    SELECT 'state_no_sl', lc_sas, nm_ecrou_init, dt_debut_situ_penit::DATE
    FROM unit_states WHERE NOT sas_sl
    UNION ALL
    SELECT 'entry', lc_sas, nm_ecrou_init, min_dt FROM unit_states
    UNION ALL
    SELECT 'exit', lc_sas, nm_ecrou_init, max_dt FROM unit_states WHERE year(max_dt) < 9000
)
SELECT
    basis, lc_sas, annee,
    count(*) FILTER (m = 1) AS m01, count(*) FILTER (m = 2) AS m02, count(*) FILTER (m = 3) AS m03,
    count(*) FILTER (m = 4) AS m04, count(*) FILTER (m = 5) AS m05, count(*) FILTER (m = 6) AS m06,
    count(*) FILTER (m = 7) AS m07, count(*) FILTER (m = 8) AS m08, count(*) FILTER (m = 9) AS m09,
    count(*) FILTER (m = 10) AS m10, count(*) FILTER (m = 11) AS m11,
    count(*) FILTER (m = 12) AS m12, count(*) AS total
FROM (
    SELECT DISTINCT basis, lc_sas, nm_ecrou_init, year(on_date)::INT AS annee, month(on_date) AS m
    FROM seen
)
GROUP BY basis, lc_sas, annee
