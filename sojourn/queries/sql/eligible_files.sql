-- uses: eligibility_spells
SELECT
    s.nm_ecrou_init, dt_dbt_elig, dt_fin_elig,
    CASE WHEN dt_deuxtiersdepeine <= dt_fin_elig THEN greatest(dt_deuxtiersdepeine, dt_dbt_elig)
    END AS dt_dbt_elig_lsc,
    CASE WHEN eligible_lscd AND dt_trois_mois_avt <= dt_fin_elig
         THEN greatest(dt_trois_mois_avt, dt_dbt_elig) END AS dt_dbt_elig_lscd,
    qtm_ferme_tacc, cd_cp_redr, dt_ecrou_initial, dt_libe_prev, dt_fin_peine, dt_leveecr, leveecr_lc
FROM eligibility_spells s
JOIN eligibility_flags f ON f.id_situ_penale = first_id
JOIN sentence_states_linked l ON l.id_situ_penale = first_id
WHERE spell_count = 1 AND year(dt_dbt_elig) >= 2017
  AND dt_fin_elig < (SELECT max(dt_max) FROM sentence_states)
