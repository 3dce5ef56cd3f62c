-- uses: unit_monthly_flows
WITH captions (metric, effectifs) AS (
    VALUES ('a1', '1 - Nouveaux entrants en SAS'),
           ('b1', '2 - Sortants de SAS'),
           ('b2', '2.1 - sortants de détention, tous'),
           ('d1', '2.1.1 - sortie aménagement de peine'),
           ('d2', '2.1.2 - sortie LSC classique'),
           ('d3', '2.1.3 - sortie LSC de plein droit')
), reported AS (
    SELECT * FROM unit_monthly_flows
    SEMI JOIN captions USING (metric)
    WHERE scope = 'published' AND annee = 2023 AND mois <= 9
), table_lines AS (
    SELECT DISTINCT lc_sas, unnest((SELECT list(metric) FROM captions)) AS metric FROM reported
)
SELECT
    grouping(lc_sas) = 1 AS is_total,
    coalesce(lc_sas, 'France entière') AS lc_sas,
    effectifs,
    sum(if(mois = 1, n_files, 0))::BIGINT AS m01,
    sum(if(mois = 2, n_files, 0))::BIGINT AS m02,
    sum(if(mois = 3, n_files, 0))::BIGINT AS m03,
    sum(if(mois = 4, n_files, 0))::BIGINT AS m04,
    sum(if(mois = 5, n_files, 0))::BIGINT AS m05,
    sum(if(mois = 6, n_files, 0))::BIGINT AS m06,
    sum(if(mois = 7, n_files, 0))::BIGINT AS m07,
    sum(if(mois = 8, n_files, 0))::BIGINT AS m08,
    sum(if(mois = 9, n_files, 0))::BIGINT AS m09,
    coalesce(sum(n_files), 0)::BIGINT AS total
FROM table_lines
JOIN captions USING (metric)
LEFT JOIN reported USING (lc_sas, metric)
GROUP BY GROUPING SETS ((lc_sas, effectifs), (effectifs))
