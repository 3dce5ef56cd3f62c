-- uses: cell_repair
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY id_ugc ORDER BY date_debut, id_ugc_histo) AS place
    FROM cell_repair
), islands AS (
    SELECT
        *,
        place - row_number() OVER (
            PARTITION BY id_ugc, cd_type_quartier, capa_ope, fl_indisp ORDER BY place) AS island
    FROM placed
)
SELECT
    id_ugc, (row_number() OVER w)::INT AS run_no, cd_type_quartier, capa_ope, fl_indisp,
    min(date_debut) AS valid_from, lead(min(date_debut)) OVER w AS valid_until,
    count(*) AS n_versions
FROM islands
GROUP BY id_ugc, cd_type_quartier, capa_ope, fl_indisp, island
WINDOW w AS (PARTITION BY id_ugc ORDER BY min(place))
