-- uses: followup_durations, ward_link_job
WITH episodes AS (
    SELECT
        cd_quartier_simple, ap, date_situ_ugc AS a, if(ap, dt_dbt_ap, date_next_situ_ugc) AS b,
        least(a, b) AS lo, greatest(a, b) AS hi, date_diff('month', lo, hi)::INT AS m,
        if(lo + to_months(m) > hi, m - 1, m) AS n,
        (lo + to_months(n))::DATE AS reached,
        sign(b - a) * (n + (hi - reached) / ((lo + to_months(n + 1))::DATE - reached)) AS t_months
    FROM ward_link_job
)
SELECT 'year' AS analysis, annee::VARCHAR AS stratum, t_months, ap FROM followup_durations
UNION ALL
SELECT 'unit', if(cd_quartier_simple = 'SAS', 'SAS', 'hors SAS'), t_months, ap FROM episodes
UNION ALL
SELECT 'ward', cd_quartier_simple, t_months, ap FROM episodes
