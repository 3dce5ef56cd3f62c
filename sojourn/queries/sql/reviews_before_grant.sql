-- uses: newest_register
WITH hearings AS (
    SELECT DISTINCT
        nm_ecrou_init, prononce_date,
        min(prononce_date) FILTER (prononce = 'Accordé') OVER (PARTITION BY nm_ecrou_init)
            AS granted_on
    FROM newest_register
    WHERE nm_ecrou_init IS NOT NULL AND prononce_date IS NOT NULL
)
SELECT was_granted, n_hearings, count(*) AS n_files, avg(span) AS mean_days
FROM (
    SELECT
        granted_on IS NOT NULL AS was_granted,
        count(*)::INT AS n_hearings,
        max(prononce_date) - min(prononce_date) AS span
    FROM hearings
    WHERE (prononce_date > granted_on) IS NOT TRUE
    GROUP BY nm_ecrou_init, granted_on
)
GROUP BY ALL
