-- uses: custody_adjustments, adjustments_in_force
SELECT *, n_states / sum(n_states) OVER (PARTITION BY annee) AS share
FROM (
    SELECT
        year(dt_debut_situ_penit)::INT AS annee,
        coalesce(upper(c.amenagement), 'NONE') AS by_codes,
        coalesce(f.amenagement, 'NONE') AS in_force,
        count(*) AS n_states,
        count(DISTINCT c.nm_ecrou_init) AS n_files
    FROM custody_adjustments c
    JOIN adjustments_in_force f USING (id_situ_penit)
    JOIN distinct_custody USING (id_situ_penit)
    GROUP BY ALL
)
