-- uses: eligibility_followup_job
WITH spans AS (
    SELECT DISTINCT dt_dbt_elig AS a, unnest([dt_fin_elig, dt_dbt_ap]) AS b
    FROM eligibility_followup_job
), lengths AS (
    SELECT
        a, b, least(a, b) AS lo, greatest(a, b) AS hi, date_diff('month', lo, hi)::INT AS m,
        if(lo + to_months(m) > hi, m - 1, m) AS n,
        (lo + to_months(n))::DATE AS reached,
        sign(b - a) * (n + (hi - reached) / ((lo + to_months(n + 1))::DATE - reached)) AS months
    FROM spans
)
SELECT
    nm_ecrou_init, spell_no, year(dt_dbt_elig)::INT AS annee, amenagement, ap,
    o.months AS duree_observation, e.months AS duree_ap, if(ap, e.months, o.months) AS t_months
FROM eligibility_followup_job
LEFT JOIN lengths o ON o.a = dt_dbt_elig AND o.b = dt_fin_elig
LEFT JOIN lengths e ON e.a = dt_dbt_elig AND e.b = dt_dbt_ap
WHERE NOT amenagement_mse
