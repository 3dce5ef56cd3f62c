-- uses: unit_list
SELECT DISTINCT
    id_ugc, cd_etablissement, (cd_type_hebergement = 'SL') IS TRUE AS sas_sl, lc_sas, d_app
FROM cells
LEFT JOIN unit_list ON cd_etab_rat = cd_etablissement
WHERE flag_validite = 'Y'
  AND (type_quartier = 'SAS' OR (type_quartier = 'QCSL' AND cd_etablissement = '07600606'))
