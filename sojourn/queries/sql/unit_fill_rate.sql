-- uses: housed_days, unit_presence
WITH sites AS (
    SELECT
        cd_etab_rat AS cd_etablissement, month_start::DATE AS on_date,
        string_agg(lc_sas, ' + ' ORDER BY lc_sas) AS units, sum(places)::BIGINT AS places_prevues
    FROM (
        SELECT
            cd_etab_rat, lc_sas, min(coalesce(dt_ouverture, d_app)) AS opened,
            max(places_prevues) AS places
        FROM unit_list
        WHERE cd_etab_rat IS NOT NULL AND lc_sas IS NOT NULL
        GROUP BY ALL
    )
    JOIN generate_series(DATE '1900-01-01', DATE '2023-10-01', INTERVAL 1 MONTH) months(month_start)
        ON month_start >= opened
    GROUP BY ALL
), inside AS (
    SELECT DISTINCT d.cd_etablissement, on_date, id_situ_penit, sas_sl
    FROM housed_days d JOIN unit_presence USING (id_situ_penit)
)
SELECT
    cd_etablissement, on_date, units, places_prevues, count(id_situ_penit) AS n_files,
    count(*) FILTER (sas_sl) AS n_on_sl_place,
    if(places_prevues > 0, n_files / places_prevues, NULL) AS fill_rate
FROM sites
LEFT JOIN inside USING (cd_etablissement, on_date)
GROUP BY cd_etablissement, on_date, units, places_prevues
