-- uses: facility_reference
SELECT
    if(year(dt_fermeture) = 9999, lc_etab, NULL) AS lc_etab,
    coalesce(sum(capa_ope) FILTER (type_quartier = 'SAS'), 0)::BIGINT AS capa_recorded,
    coalesce(sum(capa_ope), 0)::BIGINT AS capa_corrected,
    coalesce(sum(capa_ope) FILTER (cd_type_hebergement = 'SL'), 0)::BIGINT AS capa_sl
FROM (SELECT DISTINCT * FROM cells)
LEFT JOIN facility_reference USING (cd_etablissement)
WHERE flag_validite = 'Y'
  AND (type_quartier = 'SAS' OR (type_quartier = 'QCSL' AND cd_etablissement = '07600606'))
GROUP BY 1
