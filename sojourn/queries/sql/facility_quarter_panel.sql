-- uses: ward_link_job, unit_opening_dates
SELECT
    cd_etablissement, quarter_start, count(*) AS n_files, count(*) FILTER (ap) AS n_adjusted,
    avg(ap::INT) AS rate, date_trunc('quarter', dt_opening)::DATE AS opening_quarter,
    (date_diff('month', opening_quarter, quarter_start) // 3)::INT AS event_time
FROM (
    SELECT *, date_trunc('quarter', if(ap, dt_dbt_ap, dt_fin_elig))::DATE AS quarter_start
    FROM ward_link_job
    QUALIFY episode_no = max(episode_no) OVER (PARTITION BY nm_ecrou_init)
)
LEFT JOIN unit_opening_dates USING (cd_etablissement)
GROUP BY cd_etablissement, quarter_start, dt_opening
