-- uses: survival_curves
WITH drops AS (
    SELECT *, lag(survival, 1, 1) OVER (PARTITION BY stratum ORDER BY step) - survival AS fall
    FROM survival_curves
    WHERE analysis = 'ward' AND t_months <= 12
)
SELECT
    * EXCLUDE (analysis, fall),
    survival * greatest(t_months, 0)
        + sum(fall * greatest(t_months, 0)) OVER (PARTITION BY stratum ORDER BY step) AS mean_wait
FROM drops
