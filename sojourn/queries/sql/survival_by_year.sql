-- uses: survival_curves
SELECT stratum::INT AS annee, * EXCLUDE (analysis, stratum)
FROM survival_curves
WHERE analysis = 'year' AND t_months <= 24
