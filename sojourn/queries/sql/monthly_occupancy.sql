-- uses: daily_headcount, cell_repair
WITH versions AS (
    SELECT *
    FROM (
        SELECT
            *,
            unnest(generate_series(
                date_trunc('month', date_debut), DATE '2023-10-01', INTERVAL 1 MONTH))::DATE
                AS on_date
        FROM cell_repair
    )
    WHERE date_debut <= on_date
    QUALIFY row_number() OVER (
        PARTITION BY id_ugc, on_date ORDER BY date_debut DESC, id_ugc_histo DESC) = 1
), supply AS (
    SELECT cd_etablissement, on_date, count(*) AS cell_count, sum(capa_ope)::BIGINT AS places
    FROM versions
    WHERE cd_etablissement IS NOT NULL
    GROUP BY ALL
)
SELECT
    cd_etablissement, on_date,
    coalesce(n_files, 0) AS n_files,
    coalesce(cell_count, 0) AS n_cells,
    coalesce(places, 0) AS capacity,
    if(places > 0, coalesce(n_files, 0) / places, NULL) AS density
FROM supply
FULL JOIN (SELECT * FROM daily_headcount WHERE day(on_date) = 1) USING (cd_etablissement, on_date)
