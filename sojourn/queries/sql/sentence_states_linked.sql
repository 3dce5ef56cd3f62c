-- uses: sentence_states, last_release, first_custody_days
SELECT s.* EXCLUDE (dt_max), dt_leveecr, cd_motif_mouvement, leveecr_lc, dt_ecrou_initial
FROM sentence_states s
JOIN (
    SELECT * FROM last_release
    QUALIFY id_mouvement = min(id_mouvement) OVER (PARTITION BY nm_ecrou_init)
) USING (nm_ecrou_init)
JOIN first_custody_days USING (nm_ecrou_init)
WHERE dt_leveecr <= dt_max
