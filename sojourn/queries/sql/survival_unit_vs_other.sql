-- uses: survival_curves
SELECT * EXCLUDE (analysis) FROM survival_curves WHERE analysis = 'unit' AND t_months <= 12
