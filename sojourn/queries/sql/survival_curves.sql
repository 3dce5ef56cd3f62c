-- uses: survival_samples
WITH steps AS (
    SELECT
        analysis, stratum, t_months,
        (sum(count(*)) OVER (PARTITION BY analysis, stratum ORDER BY t_months DESC))::BIGINT
            AS n_risk,
        count(*) FILTER (ap) AS n_event,
        count(*) FILTER (NOT ap) AS n_censor
    FROM survival_samples
    WHERE t_months IS NOT NULL
    GROUP BY analysis, stratum, t_months
), products AS (
    SELECT
        *,
        (row_number() OVER w)::INT AS step,
        product(1 - n_event / n_risk) OVER w AS survival,
        sqrt(sum(n_event / n_risk / nullif(n_risk - n_event, 0)) OVER w) AS spread
    FROM steps
    WINDOW w AS (PARTITION BY analysis, stratum ORDER BY t_months)
)
SELECT
    analysis, stratum, step, t_months, n_risk, n_event, n_censor, survival,
    CASE WHEN n_event < n_risk THEN survival * exp(-1.959964 * spread) END AS ci_low,
    CASE WHEN n_event < n_risk THEN least(1, survival * exp(1.959964 * spread)) END AS ci_high
FROM products
