-- uses: last_release
WITH states AS (
    SELECT
        *,
        CASE WHEN cd_cp_globale NOT IN ('NA', '(ND)', '(NF)', '(NR)') THEN cd_cp_globale
             WHEN cd_cp_glo_man NOT IN ('NA', '(ND)', '(NF)', '(NR)') THEN cd_cp_glo_man
             WHEN cd_cp_detail IN ('PR', 'PRE', 'PRV', 'APP', 'DAP', 'DPO', 'OPP', 'POU') THEN 'PR'
             ELSE 'CO' END AS cd_cp_redr,
        CASE WHEN dt_libe_prev IS NULL THEN 'missing'
             WHEN year(dt_libe_prev) >= 9000 THEN 'open'
             WHEN dt_libe_prev < dt_debut_situ_penale THEN 'stale'
             WHEN dt_leveecr >= dt_debut_situ_penale THEN 'compared' END AS status
    FROM (SELECT DISTINCT * FROM sentence_history WHERE nm_ecrou_init IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT nm_ecrou_init, dt_leveecr FROM last_release) USING (nm_ecrou_init)
)
SELECT
    tp_source, year(dt_debut_situ_penale)::INT AS annee, cd_cp_redr, count(*) AS n_states,
    count(DISTINCT nm_ecrou_init) AS n_files,
    count(*) FILTER (status = 'missing') AS n_missing,
    count(*) FILTER (status = 'open') AS n_open,
    count(*) FILTER (status = 'stale') AS n_stale,
    count(*) FILTER (status = 'compared') AS n_compared,
    avg(dt_leveecr - dt_libe_prev) FILTER (status = 'compared') AS mean_error_days,
    median(dt_leveecr - dt_libe_prev) FILTER (status = 'compared') AS median_error_days
FROM states
GROUP BY ALL
