-- uses: released_files
WITH timed AS (
    SELECT
        year(dt_leveecr)::INT AS annee, from_unit, dt_retour IS NOT NULL AS returned,
        dt_leveecr AS lo, coalesce(dt_retour, DATE '2023-10-01') AS hi,
        date_diff('month', lo, hi)::INT AS m, if(lo + to_months(m) > hi, m - 1, m) AS n,
        (lo + to_months(n))::DATE AS reached,
        n + (hi - reached) / ((lo + to_months(n + 1))::DATE - reached) AS months
    FROM released_files
), steps AS (
    SELECT
        annee, from_unit, months, count(*) AS n_leaving, count(*) FILTER (returned) AS n_events,
        sum(count(*)) OVER (PARTITION BY annee, from_unit ORDER BY months DESC) AS at_risk
    FROM timed
    GROUP BY annee, from_unit, months
)
SELECT
    annee, from_unit, at_month, sum(n_leaving)::BIGINT AS n_released,
    sum(if(months >= at_month, n_leaving, 0))::BIGINT AS n_risk,
    sum(if(months <= at_month, n_events, 0))::BIGINT AS n_returned,
    if(n_risk > 0, 1 - product(if(months <= at_month, 1 - n_events / at_risk, 1)), NULL)
        AS share_returned
FROM steps, (VALUES (1), (6), (12), (24)) AS grid (at_month)
GROUP BY annee, from_unit, at_month
