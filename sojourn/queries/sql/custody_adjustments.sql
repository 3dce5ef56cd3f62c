-- uses: distinct_custody
SELECT
    id_situ_penit,
    nm_ecrou_init,
    (cd_motif_hebergement IN ('PE', 'PSE', 'PSEM', 'SEFIP', 'DDSE')) IS NOT TRUE AS top_detention,
    CASE WHEN cd_motif_hebergement IN ('PSE', 'PSEM', 'SEFIP', 'DDSE') THEN 'DDSE'
         WHEN cd_motif_hebergement = 'PE' THEN 'PE_nheb'
         WHEN cd_amenagement_peine = 'PE' THEN 'PE_heb'
         WHEN (cd_amenagement_peine = 'SL' OR cd_type_amenagement = 'SL')
          AND (cd_statut_semi_liberte = 'O' OR cd_categ_admin LIKE '%SL%') THEN 'SL'
    END AS amenagement
FROM distinct_custody
WHERE top_ecroue = 1 AND nm_ecrou_init IS NOT NULL
