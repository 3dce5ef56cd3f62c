-- uses: custody_states
WITH islands AS (
    SELECT *, state_no - row_number() OVER (PARTITION BY nm_ecrou_init ORDER BY state_no) AS island
    FROM custody_states
    WHERE indic_amenagement
)
SELECT
    nm_ecrou_init,
    (row_number() OVER (PARTITION BY nm_ecrou_init ORDER BY island))::INT AS spell_no,
    (count(*) OVER (PARTITION BY nm_ecrou_init))::INT AS spell_count,
    first(dt_situ_penit ORDER BY state_no) AS dt_dbt_ap,
    last(dt_next_situ_penit ORDER BY state_no) AS dt_fin_ap,
    first(amenagement ORDER BY state_no) AS amenagement,
    first(top_lsc ORDER BY state_no) AS top_lsc
FROM islands
GROUP BY nm_ecrou_init, island
QUALIFY year(dt_dbt_ap) >= 2017
