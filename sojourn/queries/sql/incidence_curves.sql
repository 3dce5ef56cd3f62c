-- uses: followup_durations
WITH steps AS (
    SELECT
        t_months,
        (sum(count(*)) OVER (ORDER BY t_months DESC))::BIGINT AS n_risk,
        count(*) FILTER (amenagement <> 'Non_AP') AS n_any,
        list(amenagement) AS outcomes
    FROM followup_durations
    WHERE t_months IS NOT NULL
    GROUP BY t_months
), overall AS (
    SELECT
        *,
        (row_number() OVER (ORDER BY t_months))::INT AS step,
        product(1 - n_any / n_risk) OVER (ORDER BY t_months) AS survival
    FROM steps
), per_cause AS (
    SELECT
        *,
        len([outcome FOR outcome IN outcomes IF outcome = cause]) AS n_event,
        lag(survival, 1, 1) OVER (PARTITION BY cause ORDER BY step) AS earlier
    FROM (
        SELECT
            *,
            unnest((SELECT list(DISTINCT amenagement) FROM followup_durations WHERE ap)) AS cause
        FROM overall
    )
)
SELECT
    cause, step, t_months, n_risk, n_event, survival,
    sum(earlier * n_event / n_risk) OVER (PARTITION BY cause ORDER BY step) AS incidence
FROM per_cause
