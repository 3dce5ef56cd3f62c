-- uses: followup_durations, ward_link_job
WITH paths AS (
    SELECT
        nm_ecrou_init,
        first(cd_quartier_simple ORDER BY episode_no) FILTER (cd_quartier_simple <> 'SAS') AS ward,
        dt_dbt_elig AS a,
        min(date_situ_ugc) FILTER (cd_quartier_simple = 'SAS') AS b
    FROM ward_link_job
    GROUP BY nm_ecrou_init, dt_dbt_elig
), timed AS (
    SELECT
        *, least(a, b) AS lo, greatest(a, b) AS hi, date_diff('month', lo, hi)::INT AS m,
        if(lo + to_months(m) > hi, m - 1, m) AS n,
        (lo + to_months(n))::DATE AS reached,
        sign(b - a) * (n + (hi - reached) / ((lo + to_months(n + 1))::DATE - reached)) AS t_unit
    FROM paths
)
SELECT
    nm_ecrou_init, annee, year(dt_fin_elig)::INT AS exit_year, qtm_ferme_tacc,
    CASE WHEN qtm_ferme_tacc <= 180 THEN 1 WHEN qtm_ferme_tacc <= 360 THEN 2
         WHEN qtm_ferme_tacc <= 720 THEN 3 ELSE 4 END AS quantum_band,
    if(dt_dbt_elig > dt_ecrou_initial, dt_dbt_elig - dt_ecrou_initial, 0)::INT AS wait_days,
    coalesce(ward, 'none') AS first_ward, b IS NOT NULL AS in_unit, t_unit, t_months, d.ap
FROM followup_durations d
JOIN eligibility_followup_job USING (nm_ecrou_init, spell_no)
LEFT JOIN timed USING (nm_ecrou_init)
QUALIFY spell_no = min(spell_no) OVER (PARTITION BY nm_ecrou_init) AND exit_year >= 2022
