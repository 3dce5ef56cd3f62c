-- uses: incidence_curves
SELECT
    cause, at_month::INT AS at_month,
    count(*) FILTER (t_months >= at_month) AS n_risk,
    count(*) FILTER (t_months <= at_month AND amenagement = cause) AS cum_events,
    count(*) FILTER (t_months <= at_month AND ap AND amenagement <> cause) AS cum_competing,
    count(*) FILTER (t_months <= at_month AND NOT ap) AS cum_censored,
    t_q10, t_q60
FROM followup_durations, generate_series(0, 24, 3) months(at_month), (
    SELECT
        cause,
        min(t_months) FILTER (incidence >= 0.1 - 1e-9) AS t_q10,
        min(t_months) FILTER (incidence >= 0.6 - 1e-9) AS t_q60
    FROM incidence_curves
    GROUP BY cause
)
GROUP BY ALL
