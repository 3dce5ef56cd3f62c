-- uses: distinct_custody
SELECT
    nm_ecrou_init, id_situ_penit, cd_etablissement,
    unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS on_date
FROM (
    SELECT
        *,
        dt_debut_situ_penit::DATE AS first_day,
        least(dt_fin_situ_penit::DATE, lead(dt_debut_situ_penit::DATE) OVER w - 1,
              DATE '2023-10-01') AS last_day
    FROM distinct_custody
    WHERE nm_ecrou_init IS NOT NULL
    WINDOW w AS (PARTITION BY nm_ecrou_init ORDER BY dt_debut_situ_penit, id_situ_penit)
)
WHERE top_ecroue = 1 AND top_heberge = 1 AND cd_etablissement NOT IN ('NA', '(ND)', '(NF)', '(NR)')
