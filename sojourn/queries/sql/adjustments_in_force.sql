-- uses: distinct_custody
SELECT
    id_situ_penit,
    nm_ecrou_init,
    CASE WHEN cd_amenagement_peine IN ('SL', 'PE', 'PSE', 'SEFIP', 'PSEM', 'DDSE', 'DDSEAM')
          AND dt_debut_exec <= DATE '2023-10-01'
          AND (dt_suspsl IS NULL OR year(dt_suspsl) = 1990 OR dt_suspsl > DATE '2023-10-01')
         THEN cd_amenagement_peine END AS cd_amenagement_peine_2,
    (cd_motif_hebergement IN ('PE', 'PSE', 'PSEM', 'SEFIP', 'DDSE')) IS NOT TRUE AS top_detention,
    if(top_detention,
       CASE cd_amenagement_peine_2 WHEN 'PE' THEN 'PE_HEB' WHEN 'SL' THEN 'SL' END,
       if(cd_motif_hebergement = 'PE', 'PE_NHEB', 'DDSE')) AS amenagement,
    (top_lsc = '1' AND amenagement IS NOT NULL) IS TRUE AS lsc
FROM distinct_custody
