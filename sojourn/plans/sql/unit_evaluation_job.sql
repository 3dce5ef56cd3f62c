-- uses: unit_opening_dates, unit_reach_by_profile, person_days, leave_events
WITH observations AS MATERIALIZED (
    SELECT
        (SELECT min_by(cd_etablissement, episode_no) FROM ward_link_job e
         WHERE e.nm_ecrou_init = c.nm_ecrou_init AND cd_quartier_simple = 'SAS') AS site,
        in_unit, unnest([1, 2]) AS asks, unnest([ap, underserved IS TRUE])::INT AS hits
    FROM study_cohort c JOIN unit_reach_by_profile USING (quantum_band, first_ward)
    UNION ALL
    SELECT cd_etablissement, in_unit, 3, count(kind)
    FROM person_days
    LEFT JOIN (FROM leave_events WHERE kind = 'granted') USING (nm_ecrou_init, on_date)
    WHERE year(on_date) >= 2022
    GROUP BY nm_ecrou_init, on_date, cd_etablissement, in_unit
), totals AS (
    SELECT site, in_unit, asks, count(*) AS n, sum(hits) AS hits FROM observations GROUP BY ALL
), compared AS (
    SELECT
        cd_etablissement, question::INT AS question, dt_opening, neuve,
        sum(n) FILTER (in_unit) AS n, sum(hits) FILTER (in_unit) AS hits,
        sum(n) FILTER (NOT in_unit) AS n_other, sum(hits) FILTER (NOT in_unit) AS hits_other
    FROM (SELECT cd_etablissement, dt_opening, neuve FROM unit_opening_dates
          UNION ALL SELECT NULL, NULL, NULL)
    CROSS JOIN generate_series(1, 3) questions(question)
    LEFT JOIN totals
        ON asks = question AND (NOT in_unit OR cd_etablissement IS NULL OR site = cd_etablissement)
    GROUP BY ALL
)
SELECT
    cd_etablissement, question, dt_opening, neuve, coalesce(n, 0)::BIGINT AS n_unit,
    hits / n * if(question = 3, year_days, 1) AS value_unit,
    hits_other / n_other * if(question = 3, year_days, 1) AS value_other,
    if(value_unit + value_other IS NULL, NULL, hits * n_other > hits_other * n) AS higher
FROM compared, (SELECT max(365.25) AS year_days FROM leave_events WHERE kind = 'granted')
