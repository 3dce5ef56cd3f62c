-- uses: eligibility_flags
WITH numbered AS (
    SELECT *, row_number() OVER w AS place, sum((NOT eligible_ap)::INT) OVER w AS breaks
    FROM eligibility_flags
    WINDOW w AS (PARTITION BY nm_ecrou_init ORDER BY dt_situ_penale, id_situ_penale)
)
SELECT
    nm_ecrou_init,
    (row_number() OVER (PARTITION BY nm_ecrou_init ORDER BY breaks))::INT AS spell_no,
    (count(*) OVER (PARTITION BY nm_ecrou_init))::INT AS spell_count,
    first(dt_situ_penale ORDER BY place) AS dt_dbt_elig,
    last(dt_next_situ_penale ORDER BY place) AS dt_fin_elig,
    first(id_situ_penale ORDER BY place) AS first_id,
    count(*) AS n_states
FROM numbered
WHERE eligible_ap
GROUP BY nm_ecrou_init, breaks
