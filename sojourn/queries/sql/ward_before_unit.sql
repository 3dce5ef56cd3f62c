-- uses: unit_presence
WITH predecessors AS (
    SELECT
        id_situ_penit,
        lag(id_situ_penit) OVER w AS earlier_id,
        regexp_replace(lag(cd_categ_admin) OVER w, '^Q', '') AS category
    FROM distinct_custody
    WINDOW w AS (PARTITION BY nm_ecrou_init ORDER BY dt_debut_situ_penit, id_situ_penit)
), origins AS (
    SELECT
        lc_sas,
        if(earlier_id IS NULL, 'none', coalesce(
            [ward FOR ward IN ['MA', 'CD', 'MC', 'CSL', 'CPA', 'EPM', 'SAS']
             IF starts_with(category, ward)][1], 'other')) AS origin
    FROM unit_presence
    JOIN predecessors USING (id_situ_penit)
    WHERE rang_sas = 1
)
SELECT
    lc_sas, origin, count(*) AS n_files,
    count(*) / sum(count(*)) OVER (PARTITION BY lc_sas) AS share
FROM origins
GROUP BY lc_sas, origin
