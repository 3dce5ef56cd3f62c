-- uses: cell_repair, facility_reference
SELECT
    id_ugc_histo,
    type_etab,
    CASE WHEN type_etab = 'EPM' THEN 'EPM'
         WHEN type_etab = 'CSL' THEN 'CSL/QSL'
         WHEN type_etab <> 'CP' THEN type_etab || '/Q' || type_etab END AS ward_facility,
    CASE WHEN lc_code LIKE '%SAS%' THEN 'SAS'
         WHEN lc_code LIKE '%QPA%' THEN 'CPA/QPA'
         WHEN lc_code LIKE '%MC%' THEN 'MC/QMC'
         WHEN lc_code LIKE '%CD%' THEN 'CD/QCD'
         WHEN lc_code LIKE '%MA%' THEN 'MA/QMA'
         WHEN lc_code LIKE '%SL%' THEN 'CSL/QSL'
         WHEN regexp_matches(lc_code, 'SMPR|EPSN|UHSI|UHSA|CNE') THEN 'AUT' END AS ward_label,
    len([code FOR code IN ['DISC', 'ISOL', 'NURS', 'QCP', 'QPR', 'UDV', 'UHSA', 'UHSI', 'UVF']
         IF cd_type_hebergement = code OR contains(lc_code, code)]) > 0 AS fl_hors_capa,
    ((cd_type_hebergement = 'EPSN' OR lc_code LIKE '%EPSN%')
     AND cd_etablissement IN ('07100101', '07601515')) IS TRUE AS fl_epsn,
    if(fl_hors_capa OR fl_epsn, 'AUT', coalesce(ward_facility, cd_type_quartier, ward_label))
        AS cd_type_quartier_red
FROM cell_repair
LEFT JOIN facility_reference USING (cd_etablissement)
