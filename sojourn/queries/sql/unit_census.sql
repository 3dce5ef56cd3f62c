-- uses: unit_states
SELECT
    lc_sas,
    count(*) AS n_files,
    count(*) FILTER (sas_sl) AS n_on_sl_place,
    count(*) FILTER (NOT top_detention OR (
        cd_amenagement_peine IN ('PE', 'SL') AND dt_debut_exec <= DATE '2023-07-01'
        AND (dt_suspsl IS NULL OR year(dt_suspsl) = 1990 OR dt_suspsl > DATE '2023-07-01')
    )) AS n_adjusted
FROM (
    SELECT * FROM unit_states
    WHERE DATE '2023-07-01' BETWEEN dt_debut_situ_penit::DATE AND dt_fin_situ_penit::DATE
    QUALIFY rang_sas = max(rang_sas) OVER (PARTITION BY nm_ecrou_init, lc_sas)
)
GROUP BY lc_sas
