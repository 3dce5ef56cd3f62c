-- uses: unit_states
SELECT
    lc_sas,
    date_trunc('month', dt_debut_situ_penit)::DATE AS month_start,
    count(*) FILTER (by_cell AND by_category) AS n_both,
    count(*) FILTER (by_cell AND NOT by_category) AS n_cell_only,
    count(*) FILTER (by_category AND NOT by_cell) AS n_category_only,
    n_both / (n_both + n_cell_only + n_category_only) AS agreement,
    count(DISTINCT nm_ecrou_init) AS n_files,
    count(DISTINCT nm_ecrou_init) FILTER (by_cell AND by_category) AS n_files_confirmed
FROM unit_states
GROUP BY 1, 2
