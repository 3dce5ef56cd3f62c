-- uses: ward_link_job
WITH counts AS (
    SELECT
        cd_tgi, year(dt_fin_elig)::INT AS exit_year, count(*) AS n_files,
        count(*) FILTER (cd_quartier_simple = 'SAS') AS n_from_unit,
        count(*) FILTER (ap) AS n_adjusted
    FROM (
        SELECT * FROM ward_link_job
        QUALIFY episode_no = max(episode_no) OVER (PARTITION BY nm_ecrou_init)
    )
    GROUP BY 1, 2
)
SELECT
    *,
    n_adjusted / n_files AS rate,
    sum(n_adjusted) OVER other_courts / sum(n_files) OVER other_courts AS rate_elsewhere
FROM counts
WINDOW other_courts AS (
    PARTITION BY exit_year
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
