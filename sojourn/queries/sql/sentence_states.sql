-- uses: sentence_dates_next_end
SELECT *
FROM (
    SELECT
        id_situ_penale,
        h.nm_ecrou_init,
        prev_end AS dt_situ_penale,
        dt_libe_prev,
        CASE WHEN regexp_full_match(qtm_ferme_tacc_a, '[0-9]{1,4}')
              AND regexp_full_match(qtm_ferme_tacc_m, '[0-9]{1,4}')
              AND regexp_full_match(qtm_ferme_tacc_s, '[0-9]{1,4}')
              AND regexp_full_match(qtm_ferme_tacc_j, '[0-9]{1,4}')
             THEN 360 * qtm_ferme_tacc_a::INT + 30 * qtm_ferme_tacc_m::INT
                  + 7 * qtm_ferme_tacc_s::INT + qtm_ferme_tacc_j::INT
        END AS qtm_ferme_tacc,
        CASE WHEN cd_cp_globale NOT IN ('NA', '(ND)', '(NF)', '(NR)') THEN cd_cp_globale
             WHEN cd_cp_glo_man NOT IN ('NA', '(ND)', '(NF)', '(NR)') THEN cd_cp_glo_man
             WHEN cd_cp_detail IN ('PR', 'PRE', 'PRV', 'APP', 'DAP', 'DPO', 'OPP', 'POU') THEN 'PR'
             ELSE 'CO' END AS cd_cp_redr,
        max(dt_debut_situ_penale) OVER () AS dt_max
    FROM (SELECT DISTINCT * FROM sentence_history) h
    JOIN sentence_dates_next_end USING (id_situ_penale)
)
WHERE dt_situ_penale <= dt_libe_prev AND dt_situ_penale < dt_max
