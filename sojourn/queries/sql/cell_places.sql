-- uses: cell_wards
SELECT
    id_ugc_histo,
    coalesce(
        CASE WHEN cd_type_hebergement = 'SL' OR lc_code LIKE '%SL%'
               OR cd_type_quartier_red = 'CSL/QSL' OR fl_sl = 1 THEN 'SL'
             WHEN fl_epsn THEN 'EPSN' END,
        [code FOR code IN ['SMPR', 'UHSI', 'UHSA', 'CNE', 'UAT']
         IF cd_type_hebergement = code OR contains(lc_code, code)][1],
        CASE WHEN lc_code LIKE '%CPRO%' OR cd_type_hebergement = 'CPUR' THEN 'CPROU' END,
        [code FOR code IN ['DISC', 'ISOL', 'NURS', 'UVF', 'QCP', 'QPR', 'UDV']
         IF cd_type_hebergement = code OR contains(lc_code, code)][1],
        CASE WHEN lc_code LIKE '%QA%' OR cd_type_hebergement = 'ARRI' THEN 'ARRI' END,
        'NORM') AS cd_categ_admin_place,
    CASE WHEN NOT fl_qf THEN false
         WHEN fl_qf AND lc_code LIKE '%QF%' THEN true
         ELSE (fl_femme = 1) IS TRUE END AS for_women,
    CASE WHEN NOT fl_qm THEN false
         ELSE (lc_code LIKE '%QM%' OR cd_type_quartier_red = 'EPM' OR fl_mineur = 1) IS TRUE
    END AS for_minors,
    CASE WHEN for_minors AND for_women THEN 'MF' WHEN for_minors THEN 'MH'
         WHEN for_women THEN 'F' ELSE 'H' END AS cd_categ_admin_detenu
FROM cell_repair
JOIN cell_wards USING (id_ugc_histo)
LEFT JOIN facility_reference USING (cd_etablissement)
