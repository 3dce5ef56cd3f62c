-- uses: survival_curves
SELECT
    analysis, stratum,
    sum(n_event + n_censor)::BIGINT AS n_obs,
    sum(n_event)::BIGINT AS n_events,
    min(t_months) FILTER (survival <= 0.6 + 1e-9) AS t_months
FROM survival_curves
GROUP BY analysis, stratum
