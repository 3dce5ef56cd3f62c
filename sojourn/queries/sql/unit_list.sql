WITH units AS (
    SELECT
        format('{:0>3}{:0>5}', cd_orig_structure, nm_structure) AS cd_etab_sas,
        lc_structure AS lc_sas,
        dt_application AS d_app,
        format('{:0>3}{:0>5}', cd_orig_structure_rattach, nm_structure_rattach) AS cd_etab_rat
    FROM structures
    WHERE nm_type_structure = 3729
)
SELECT
    u.*, dt_ouverture, places_prevues,
    CASE WHEN regexp_full_match(places_prevues_sas, '[0-9]{1,9}') THEN places_prevues_sas::INT
    END AS places_prevues_sas,
    qsl,
    operation = 'Neuve' AS neuve
FROM units u
LEFT JOIN unit_followup f ON format('{:0>8}', f.cd_etab_sas) = u.cd_etab_sas
