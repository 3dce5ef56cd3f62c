-- uses: first_custody_days
SELECT
    id_mouvement,
    nm_ecrou_init,
    dt_mouvement_reel::DATE AS movement_date,
    lag(dt_mouvement_reel::DATE, 1, dt_ecrou_initial) OVER w AS previous_date,
    (movement_date - previous_date)::INT AS gap_days,
    lag(cd_type_mouvement) OVER w AS previous_type
FROM (SELECT DISTINCT * FROM movements)
LEFT JOIN first_custody_days USING (nm_ecrou_init)
WHERE tp_source = 'GENESIS' AND nm_ecrou_init IS NOT NULL AND dt_mouvement_reel IS NOT NULL
WINDOW w AS (PARTITION BY nm_ecrou_init ORDER BY dt_mouvement_reel, id_mouvement)
