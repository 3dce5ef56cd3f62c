-- uses: study_cohort
SELECT
    exit_year,
    count(*) FILTER (in_unit) AS n_unit,
    count(*) FILTER (NOT in_unit) AS n_other,
    avg(ap::INT) FILTER (in_unit) AS rate_unit,
    avg(ap::INT) FILTER (NOT in_unit) AS rate_other,
    count(usual) FILTER (in_unit) AS n_compared,
    avg(usual) FILTER (in_unit) AS rate_expected
FROM (
    SELECT *, avg(ap::INT) FILTER (NOT in_unit) OVER (PARTITION BY exit_year, quantum_band) AS usual
    FROM study_cohort
)
GROUP BY exit_year
