-- uses: monthly_candidates
SELECT
    cd_etablissement, on_date, count(*) AS n_housed, count(*) FILTER (candidate) AS n_candidates,
    count(*) FILTER (candidate AND (cd_categ_admin LIKE 'MA%' OR cd_categ_admin LIKE 'QMA%'))
        AS n_priority,
    count(*) FILTER (candidate AND enters) AS n_admitted,
    n_admitted / nullif(n_candidates, 0) AS admission_rate
FROM monthly_candidates
GROUP BY cd_etablissement, on_date
