SELECT
    id_situ_penale,
    nm_ecrou_init,
    coalesce(lead(dt_fin_situ_penale) OVER w, first_value(dt_debut_situ_penale) OVER w)
        AS next_end_or_first,
    coalesce(lead(dt_fin_situ_penale) OVER w, dt_debut_situ_penale) AS next_end_or_own,
    CASE WHEN year(lag(dt_fin_situ_penale) OVER w) < 9000 THEN lag(dt_fin_situ_penale) OVER w
         ELSE dt_debut_situ_penale END AS prev_end
FROM (SELECT DISTINCT * FROM sentence_history)
WHERE tp_source = 'GENESIS' AND nm_ecrou_init IS NOT NULL
WINDOW w AS (PARTITION BY nm_ecrou_init ORDER BY dt_debut_situ_penale, id_situ_penale)
