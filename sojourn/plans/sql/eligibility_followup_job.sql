-- uses: adjustment_spells
WITH linked AS (
    SELECT e.*, s.* EXCLUDE (nm_ecrou_init)
    FROM eligible_files e
    LEFT JOIN adjustment_spells s ON s.nm_ecrou_init = e.nm_ecrou_init AND dt_dbt_ap >= dt_dbt_elig
    QUALIFY rank() OVER (PARTITION BY e.nm_ecrou_init ORDER BY dt_dbt_ap) = 1
), bounded AS (
    SELECT
        *,
        least((SELECT max(dt_max) FROM sentence_states), max(dt_dbt_ap) OVER ()) AS bound,
        amenagement IS NULL AND leveecr_lc IS TRUE AS parole
    FROM linked
), labelled AS (
    SELECT
        nm_ecrou_init, coalesce(spell_no, 0) AS spell_no, qtm_ferme_tacc, cd_cp_redr,
        dt_ecrou_initial, dt_fin_peine, dt_dbt_elig, dt_fin_elig, dt_dbt_elig_lsc, dt_dbt_elig_lscd,
        if(parole, 'LC', coalesce(amenagement, 'Non_AP')) AS amenagement,
        top_lsc,
        if(parole, dt_leveecr, dt_dbt_ap) AS dt_dbt_ap,
        if(parole, dt_fin_peine, dt_fin_ap) AS dt_fin_ap
    FROM bounded b
    WHERE dt_fin_elig <= bound AND (b.dt_dbt_ap > bound) IS NOT TRUE
)
SELECT
    *,
    amenagement <> 'Non_AP' AS ap,
    if(dt_dbt_ap IS NULL, false, dt_dbt_ap <= dt_ecrou_initial + 7) AS amenagement_mse
FROM labelled
