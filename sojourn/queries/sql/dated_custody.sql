-- uses: distinct_custody
SELECT
    *,
    (CASE WHEN year(lag(dt_fin_situ_penit) OVER w) < 9000 THEN lag(dt_fin_situ_penit) OVER w
          ELSE dt_debut_situ_penit END)::DATE AS state_date
FROM distinct_custody
WHERE top_ecroue = 1 AND nm_ecrou_init IS NOT NULL
WINDOW w AS (PARTITION BY nm_ecrou_init ORDER BY dt_debut_situ_penit, id_situ_penit)
