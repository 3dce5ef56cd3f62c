-- uses: incidence_curves
SELECT * FROM incidence_curves WHERE t_months <= 24
