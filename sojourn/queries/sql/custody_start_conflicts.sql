SELECT
    nm_ecrou_init,
    count(*) AS n_rows,
    count(DISTINCT dt_ecrou_initial::DATE) AS n_dates,
    min(dt_ecrou_initial)::DATE AS first_date,
    max(dt_ecrou_initial)::DATE AS last_date,
    (last_date - first_date)::INT AS spread_days
FROM custody_start
WHERE nm_ecrou_init IS NOT NULL
GROUP BY nm_ecrou_init
HAVING n_dates >= 2
