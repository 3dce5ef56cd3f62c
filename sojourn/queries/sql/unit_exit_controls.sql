-- uses: unit_exits
SELECT
    top_ecroue, top_sortie_def, top_evade, e.amenagement,
    e.amenagement IS NULL AND cd_amenagement_peine_2 IS NOT NULL
        AND dt_debut_situ_penit < dt_debut_exec AS pending,
    sortie_def_sas, ap_sortie_sas, count(*) AS n
FROM unit_exits e
JOIN distinct_custody USING (id_situ_penit)
JOIN adjustments_in_force USING (id_situ_penit)
GROUP BY ALL
