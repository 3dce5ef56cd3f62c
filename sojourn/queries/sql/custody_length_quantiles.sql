-- uses: last_release, first_custody_days
WITH lengths AS (
    SELECT DISTINCT
        nm_ecrou_init, year(dt_leveecr)::INT AS annee,
        (dt_leveecr - dt_ecrou_initial)::INT AS length_days
    FROM last_release
    JOIN first_custody_days USING (nm_ecrou_init)
    WHERE dt_ecrou_initial <= dt_leveecr
), sorted AS (
    SELECT
        annee, unnest([10, 25, 50, 75, 90, 99]) AS pct, count(*) AS n_files,
        list(length_days ORDER BY length_days) AS ascending
    FROM lengths
    GROUP BY annee
)
SELECT annee, pct, n_files, ascending[(n_files * pct + 99) // 100] AS length_days FROM sorted
