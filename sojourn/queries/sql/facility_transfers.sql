-- uses: distinct_custody
WITH placed AS (
    SELECT
        nm_ecrou_init, cd_etablissement, dt_debut_situ_penit::DATE AS began,
        row_number() OVER (PARTITION BY nm_ecrou_init ORDER BY dt_debut_situ_penit, id_situ_penit)
            AS place
    FROM distinct_custody
    WHERE top_ecroue = 1 AND nm_ecrou_init IS NOT NULL
      AND cd_etablissement NOT IN ('NA', '(ND)', '(NF)', '(NR)')
), islands AS (
    SELECT
        *,
        place - row_number() OVER (PARTITION BY nm_ecrou_init, cd_etablissement ORDER BY place)
            AS island
    FROM placed
), visits AS (
    SELECT
        nm_ecrou_init, lag(cd_etablissement) OVER w AS from_facility,
        cd_etablissement AS to_facility, min(began) AS arrived,
        min(began) - lag(min(began)) OVER w AS prior_days
    FROM islands
    GROUP BY nm_ecrou_init, cd_etablissement, island
    WINDOW w AS (PARTITION BY nm_ecrou_init ORDER BY min(place))
)
SELECT
    from_facility, to_facility, year(arrived)::INT AS annee, count(*) AS n_transfers,
    count(DISTINCT nm_ecrou_init) AS n_files, avg(prior_days) AS mean_prior_days
FROM visits
WHERE from_facility IS NOT NULL
GROUP BY ALL
