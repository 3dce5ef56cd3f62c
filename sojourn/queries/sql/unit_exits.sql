-- uses: unit_stays
SELECT
    h.nm_ecrou_init, dt_fin_sas, id_situ_penit, amenagement, lsc,
    (top_sortie_def = '1' OR (amenagement IS NOT NULL AND top_evade = '0')) IS TRUE
        AS sortie_def_sas,
    sortie_def_sas AND amenagement IS NOT NULL AS ap_sortie_sas
FROM (
    SELECT nm_ecrou_init, min(dt_fin_sas) AS dt_fin_sas
    FROM unit_stays WHERE year(dt_fin_sas) < 9000 GROUP BY ALL
)
JOIN distinct_custody h USING (nm_ecrou_init)
JOIN adjustments_in_force USING (id_situ_penit)
WHERE dt_debut_situ_penit::DATE > dt_fin_sas
QUALIFY row_number() OVER (
    PARTITION BY h.nm_ecrou_init ORDER BY dt_debut_situ_penit, id_situ_penit) = 1
