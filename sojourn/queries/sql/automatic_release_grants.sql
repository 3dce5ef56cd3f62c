-- uses: newest_register
SELECT
    nom_fichier, nm_ecrou_init, prononce_code_etab AS cd_etablissement, prononce_date,
    date_debut, date_fin,
    CASE regexp_extract(regime, '^(DDSE|Libération|Placement|Semi)')
        WHEN 'DDSE' THEN 'DDSE'
        WHEN 'Libération' THEN 'LC'
        WHEN 'Placement' THEN if(coalesce(regime_detail = 'Hébergé', true), 'PE_HEB', 'PE_NHEB')
        WHEN 'Semi' THEN 'SL'
        ELSE 'NA' END AS amenagement
FROM newest_register
WHERE prononce = 'Accordé'
