-- uses: housed_days, cell_categories, custody_adjustments
WITH cell_days AS (
    SELECT *, unnest(generate_series(date_debut, last_day, INTERVAL 1 DAY))::DATE AS on_date
    FROM (
        SELECT
            id_ugc, date_debut, cd_etablissement, cd_categ_admin_quartier, capa_ope,
            (cd_categ_admin_place = 'SL') IS TRUE AS sl_place,
            least(lead(date_debut) OVER w - 1, DATE '2023-10-01') AS last_day
        FROM cell_categories
        WINDOW w AS (PARTITION BY id_ugc ORDER BY date_debut, id_ugc_histo)
    )
), occupants AS (
    SELECT
        id_ugc_ref AS id_ugc, on_date, count(*) AS n, count(*) FILTER (amenagement = 'SL') AS n_sl
    FROM housed_days
    JOIN distinct_custody USING (id_situ_penit)
    JOIN custody_adjustments USING (id_situ_penit)
    GROUP BY ALL
)
SELECT
    cd_etablissement, cd_categ_admin_quartier, sl_place, year(on_date)::INT AS annee,
    sum(capa_ope)::BIGINT AS place_days,
    sum(coalesce(n, 0))::BIGINT AS person_days,
    sum(coalesce(n_sl, 0))::BIGINT AS sl_person_days,
    sum(greatest(capa_ope - coalesce(n, 0), 0))::BIGINT AS vacant_days,
    sum(greatest(coalesce(n, 0) - capa_ope, 0))::BIGINT AS excess_days
FROM cell_days
LEFT JOIN occupants USING (id_ugc, on_date)
GROUP BY ALL
