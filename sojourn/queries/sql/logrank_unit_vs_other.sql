-- uses: survival_samples
WITH observations AS (
    SELECT t_months, ap, stratum = 'SAS' AS in_unit FROM survival_samples WHERE analysis = 'unit'
), times AS (
    SELECT DISTINCT
        t_months,
        count(*) OVER later AS n,
        count(*) FILTER (in_unit) OVER later AS u,
        count(*) FILTER (ap) OVER (PARTITION BY t_months) AS d
    FROM observations
    WINDOW later AS (ORDER BY t_months DESC)
), sums AS (
    SELECT
        (SELECT count(*) FROM observations WHERE in_unit) AS n_unit,
        (SELECT count(*) FROM observations WHERE NOT in_unit) AS n_other,
        (SELECT count(*) FROM observations WHERE in_unit AND ap) AS observed,
        coalesce(sum(d * u / n), 0) AS expected,
        coalesce(sum(d * (u / n) * (1 - u / n) * (n - d) / (n - 1)) FILTER (n > 1), 0)
            AS var_observed
    FROM times
)
SELECT *, (observed - expected) ^ 2 / nullif(var_observed, 0) AS chi_square FROM sums
