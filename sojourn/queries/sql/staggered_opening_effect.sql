-- uses: facility_quarter_panel
WITH openings AS (
    SELECT cd_etablissement AS site, year(dt_opening) * 4 + quarter(dt_opening) AS opened
    FROM unit_opening_dates
), rates AS (
    SELECT cd_etablissement AS site, year(quarter_start) * 4 + quarter(quarter_start) AS t, rate
    FROM facility_quarter_panel
    WHERE site NOT IN (SELECT site FROM openings WHERE opened IS NULL)
), baselines AS (
    SELECT site, cohort, avg(rate) AS baseline
    FROM rates
    JOIN (SELECT DISTINCT opened AS cohort FROM openings) ON t BETWEEN cohort - 4 AND cohort - 1
    GROUP BY ALL
), changes AS (
    SELECT
        site, cohort, (t - cohort)::INT AS elapsed, opened IS NOT DISTINCT FROM cohort AS treated,
        rate - baseline AS change
    FROM baselines
    JOIN rates USING (site)
    LEFT JOIN openings USING (site)
    WHERE t NOT BETWEEN cohort - 4 AND cohort - 1
      AND (opened IS NULL OR opened = cohort OR (opened > t AND opened > cohort))
), compared AS (
    SELECT
        *,
        count(*) FILTER (treated) OVER comparison AS n_treated,
        count(*) FILTER (NOT treated) OVER comparison AS n_control,
        change - avg(change) OVER (PARTITION BY cohort, elapsed, treated) AS residual,
        if(elapsed < 0, 'placebo', 'overall') AS phase
    FROM changes
    WINDOW comparison AS (PARTITION BY cohort, elapsed)
), sites AS (
    SELECT
        phase, elapsed,
        any_value(cohort) FILTER (treated) AS own_cohort,
        count(*) FILTER (treated) AS n_periods,
        sum(change * if(treated, 1, -n_treated / n_control)) AS contribution,
        sum(residual * if(treated, 1, -n_treated / n_control)) AS influence
    FROM compared
    WHERE n_treated > 0 AND n_control > 0
    GROUP BY GROUPING SETS ((site, elapsed), (site, phase))
)
SELECT
    coalesce(phase, 'by_period') AS estimate,
    elapsed AS quarters_since_opening,
    count(DISTINCT own_cohort) AS n_cohorts,
    count(own_cohort) AS n_facilities,
    sum(contribution) / sum(n_periods) AS effect,
    if(n_facilities > n_cohorts, sqrt(sum(influence ^ 2)) / sum(n_periods), NULL) AS std_err,
    effect - 1.959964 * std_err AS ci_low,
    effect + 1.959964 * std_err AS ci_high,
    bool_or(if(estimate = 'placebo', ci_low > 0 OR ci_high < 0, NULL)) OVER () AS placebo_fails
FROM sites
GROUP BY phase, elapsed
