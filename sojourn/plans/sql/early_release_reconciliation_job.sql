-- uses: automatic_release_grants, adjustments_in_force, last_release
WITH s AS (
    SELECT nm_ecrou_init, min(coalesce(dt_debut_exec, dt_debut_situ_penit::DATE)) AS dt_state
    FROM custody_history WHERE top_lsc = '1' GROUP BY ALL
), m AS (
    SELECT nm_ecrou_init, min(dt_mouvement_reel::DATE) AS dt_movement
    FROM movements WHERE top_lsc = '1' GROUP BY ALL
), r AS (
    SELECT
        nm_ecrou_init, min(coalesce(date_debut, prononce_date)) AS dt_register,
        bool_or(
            EXISTS (FROM adjustments_in_force f
                    WHERE f.nm_ecrou_init = g.nm_ecrou_init AND f.amenagement = g.amenagement)
            OR amenagement = 'LC'
            AND EXISTS (FROM last_release l WHERE l.nm_ecrou_init = g.nm_ecrou_init AND leveecr_lc)
        ) AS regime_confirmed
    FROM automatic_release_grants g GROUP BY nm_ecrou_init
)
SELECT
    nm_ecrou_init, if(r.nm_ecrou_init IS NULL, 'lsc', 'lscd') AS kind,
    s.nm_ecrou_init IS NOT NULL AS in_states, m.nm_ecrou_init IS NOT NULL AS in_movements,
    r.nm_ecrou_init IS NOT NULL AS in_register, dt_state, dt_movement, dt_register,
    greatest(abs(dt_state - dt_movement), abs(dt_state - dt_register),
             abs(dt_movement - dt_register))::INT AS spread_days,
    regime_confirmed
FROM s FULL JOIN m USING (nm_ecrou_init) FULL JOIN r USING (nm_ecrou_init)
WHERE nm_ecrou_init IS NOT NULL
