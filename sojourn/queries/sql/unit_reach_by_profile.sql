-- uses: study_cohort
SELECT
    quantum_band, first_ward,
    count(*) FILTER (in_unit) AS n_unit,
    count(*) FILTER (NOT in_unit) AS n_other,
    avg(ap::INT) FILTER (NOT in_unit) AS usual_rate,
    n_unit / nullif(all_unit, 0) AS share_unit,
    n_other / nullif(all_other, 0) AS share_other,
    if(n_other > 0, count(*) FILTER (ap AND NOT in_unit) * all_other < all_adjusted * n_other, NULL)
        AS underserved
FROM (
    SELECT
        *,
        count(*) FILTER (in_unit) OVER () AS all_unit,
        count(*) FILTER (NOT in_unit) OVER () AS all_other,
        count(*) FILTER (ap AND NOT in_unit) OVER () AS all_adjusted
    FROM study_cohort
)
GROUP BY quantum_band, first_ward, all_unit, all_other, all_adjusted
