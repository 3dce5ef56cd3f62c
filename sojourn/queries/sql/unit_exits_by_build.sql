-- uses: unit_stay_outcomes
SELECT
    neuve, year(dt_fin_red)::INT AS annee, count(DISTINCT lc_sas) AS n_units, count(*) AS n_exits,
    count(sortie_det) AS n_adjusted, n_adjusted / n_exits AS share_adjusted
FROM unit_stay_outcomes
JOIN (SELECT lc_sas, bool_or(neuve) AS neuve FROM unit_list GROUP BY ALL) USING (lc_sas)
WHERE in_scope AND sdef_sas AND year(dt_fin_red) < 9000
GROUP BY 1, 2
