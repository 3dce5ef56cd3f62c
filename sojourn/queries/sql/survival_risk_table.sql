-- uses: survival_curves
SELECT
    analysis, stratum, at_month::INT AS at_month,
    coalesce(sum(n_event + n_censor) FILTER (t_months >= at_month), 0)::BIGINT AS n_risk,
    coalesce(sum(n_event) FILTER (t_months <= at_month), 0)::BIGINT AS cum_events,
    coalesce(sum(n_censor) FILTER (t_months <= at_month), 0)::BIGINT AS cum_censored,
    coalesce(arg_max(survival, step) FILTER (t_months <= at_month), 1) AS survival
FROM (
    SELECT *, unnest(generate_series(0, if(analysis = 'year', 24, 12), 3)) AS at_month
    FROM survival_curves
)
GROUP BY analysis, stratum, at_month
