WITH intervals AS (
    SELECT
        'custody_history' AS table_name, nm_ecrou_init AS owner, id_situ_penit AS row_id,
        dt_debut_situ_penit AS began, dt_fin_situ_penit::DATE AS ended
    FROM custody_history
    UNION
    SELECT
        'sentence_history', nm_ecrou_init, id_situ_penale, dt_debut_situ_penale, dt_fin_situ_penale
    FROM sentence_history WHERE tp_source = 'GENESIS'
    UNION
    SELECT 'cells', id_ugc::VARCHAR, id_ugc_histo, date_debut, date_fin FROM cells
), judged AS (
    SELECT
        *,
        lead(began::DATE) OVER (PARTITION BY table_name, owner ORDER BY began, row_id) AS resumed,
        CASE WHEN ended IS NULL THEN 'null_end'
             WHEN ended < began::DATE THEN 'reversed'
             WHEN resumed IS NULL THEN NULL
             WHEN resumed = began::DATE THEN 'same_start'
             WHEN year(ended) >= 9000 THEN 'unclosed'
             WHEN resumed <= ended THEN 'overlap'
             WHEN resumed > ended + 1 THEN 'gap' END AS fault
    FROM intervals
    WHERE owner IS NOT NULL
)
SELECT
    table_name, year(began)::INT AS annee, count(*) AS n_rows,
    count(*) FILTER (fault = 'null_end') AS n_null_end,
    count(*) FILTER (fault = 'reversed') AS n_reversed,
    count(*) FILTER (fault = 'same_start') AS n_same_start,
    count(*) FILTER (fault = 'unclosed') AS n_unclosed,
    count(*) FILTER (fault = 'overlap') AS n_overlap,
    count(*) FILTER (fault = 'gap') AS n_gap
FROM judged
GROUP BY 1, 2
