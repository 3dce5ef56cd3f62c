SELECT nm_ecrou_init, min(dt_ecrou_initial)::DATE AS dt_ecrou_initial
FROM custody_start
GROUP BY nm_ecrou_init
