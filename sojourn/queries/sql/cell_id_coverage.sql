-- uses: distinct_custody
SELECT
    'id_ugc_ref' AS id_column, count(*) AS n_rows,
    min(dt_debut_situ_penit)::DATE AS min_dt, max(dt_fin_situ_penit)::DATE AS max_dt
FROM distinct_custody WHERE id_ugc_ref > -3
UNION ALL
SELECT 'id_ugc_ref_histo', count(*), min(dt_debut_situ_penit)::DATE, max(dt_fin_situ_penit)::DATE
FROM distinct_custody WHERE id_ugc_ref_histo > -3
