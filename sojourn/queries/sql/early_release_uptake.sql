-- uses: eligibility_followup_job
SELECT
    scheme, year(reached)::INT AS annee, count(*) AS n_files, count(*) FILTER (ap) AS n_adjusted,
    avg(ap::INT) AS rate, avg(dt_dbt_ap - reached) FILTER (ap) AS mean_days
FROM (
    SELECT
        min(dt_dbt_ap) FILTER (ap) AS dt_dbt_ap, bool_or(ap) AS ap,
        unnest(['lsc', 'lscd']) AS scheme, unnest([dt_dbt_elig_lsc, dt_dbt_elig_lscd]) AS reached
    FROM eligibility_followup_job
    GROUP BY nm_ecrou_init, dt_dbt_elig_lsc, dt_dbt_elig_lscd
)
WHERE reached IS NOT NULL AND NOT (ap AND dt_dbt_ap < reached)
GROUP BY 1, 2
