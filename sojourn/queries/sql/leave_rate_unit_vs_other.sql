-- uses: person_days, leave_events
WITH exposure AS (
    SELECT
        year(on_date)::INT AS annee,
        count(*) FILTER (in_unit) AS days_unit,
        count(*) FILTER (NOT in_unit) AS days_other,
        unnest(['requested', 'granted', 'refused', 'taken', 'escort']) AS kind
    FROM person_days
    GROUP BY 1
), outings AS (
    SELECT year(on_date)::INT AS annee, in_unit, kind
    FROM leave_events JOIN person_days USING (nm_ecrou_init, on_date)
)
SELECT
    annee, kind, days_unit, days_other,
    count(*) FILTER (in_unit) AS n_unit,
    count(*) FILTER (NOT in_unit) AS n_other,
    recorded,
    if(recorded, n_unit / nullif(days_unit, 0) * 365.25, NULL) AS rate_unit,
    if(recorded, n_other / nullif(days_other, 0) * 365.25, NULL) AS rate_other,
    if(n_unit > 0 AND n_other > 0, rate_unit / rate_other, NULL) AS rate_ratio,
    rate_ratio * exp(-1.959964 * sqrt(1 / n_unit + 1 / n_other)) AS ci_low,
    rate_ratio * exp(1.959964 * sqrt(1 / n_unit + 1 / n_other)) AS ci_high
FROM (SELECT *, kind IN (SELECT kind FROM leave_events) AS recorded FROM exposure)
LEFT JOIN outings USING (annee, kind)
GROUP BY annee, kind, days_unit, days_other, recorded
