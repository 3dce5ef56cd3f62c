-- uses: unit_stays, sentence_states
WITH entries AS (
    SELECT
        lc_sas, dt_deb_sas,
        CASE WHEN dt_libe_prev IS NULL THEN 'unknown'
             WHEN dt_libe_prev <= dt_deb_sas + INTERVAL 3 MONTH THEN 'final months'
             WHEN dt_libe_prev <= dt_deb_sas + INTERVAL 2 YEAR THEN 'in time'
             ELSE 'too early' END AS timing
    FROM unit_stays u
    LEFT JOIN sentence_states s
        ON s.nm_ecrou_init = u.nm_ecrou_init AND dt_situ_penale <= dt_deb_sas
    QUALIFY row_number() OVER (
        PARTITION BY u.nm_ecrou_init, cd_etablissement, lc_sas
        ORDER BY dt_situ_penale DESC, id_situ_penale DESC) = 1
)
SELECT
    lc_sas, year(dt_deb_sas)::INT AS annee, count(*) AS n_entries,
    count(*) FILTER (timing = 'final months') AS n_final_months,
    count(*) FILTER (timing = 'in time') AS n_in_time,
    count(*) FILTER (timing = 'too early') AS n_too_early,
    count(*) FILTER (timing = 'unknown') AS n_unknown
FROM entries
GROUP BY 1, 2
