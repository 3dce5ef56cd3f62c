-- uses: sentence_states_linked
WITH dates AS (
    SELECT
        *,
        dt_ecrou_initial + floor(2 * (dt_libe_prev - dt_ecrou_initial) / 3)::INT
            AS dt_deuxtiersdepeine,
        CASE WHEN day(dt_libe_prev - INTERVAL 2 YEAR) = day(dt_libe_prev)
             THEN (dt_libe_prev - INTERVAL 2 YEAR)::DATE END AS dt_deux_ans_avt,
        CASE WHEN day(dt_libe_prev - INTERVAL 3 MONTH) = day(dt_libe_prev)
             THEN (dt_libe_prev - INTERVAL 3 MONTH)::DATE END AS dt_trois_mois_avt,
        CASE leveecr_lc WHEN true THEN dt_libe_prev WHEN false THEN dt_leveecr END AS dt_fin_peine,
        CASE WHEN dt_fin_peine < dt_situ_penale THEN dt_fin_peine ELSE dt_situ_penale END AS lowered
    FROM sentence_states_linked
), ends AS (
    SELECT *, lead(lowered, 1, dt_fin_peine) OVER w AS dt_next_situ_penale
    FROM dates
    WINDOW w AS (PARTITION BY nm_ecrou_init ORDER BY lowered, id_situ_penale)
)
SELECT
    id_situ_penale, nm_ecrou_init, lowered AS dt_situ_penale, dt_next_situ_penale,
    dt_deuxtiersdepeine, dt_deux_ans_avt, dt_trois_mois_avt, dt_fin_peine,
    (qtm_ferme_tacc BETWEEN 1 AND 1800 AND dt_deux_ans_avt <= dt_next_situ_penale) IS TRUE
        AS eligible_ap,
    (qtm_ferme_tacc BETWEEN 1 AND 720 AND dt_trois_mois_avt <= dt_next_situ_penale) IS TRUE
        AS eligible_lscd
FROM ends
