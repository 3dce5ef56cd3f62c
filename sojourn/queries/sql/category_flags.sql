SELECT
    *,
    count(*) OVER (PARTITION BY cd_type_quartier_red, fl_smpr, fl_epsn, fl_uhsi, fl_uhsa, fl_cne,
                                fl_sl, fl_femme, fl_mineur, fl_cp) AS n_alike
FROM (
    SELECT
        id_categ_admin, code AS cd_categ_admin_red, ward AS cd_type_quartier_red, fl_smpr,
        code LIKE '%EPSN%' AS fl_epsn, code LIKE '%UHSI%' AS fl_uhsi, code LIKE '%UHSA%' AS fl_uhsa,
        code LIKE '%CNE%' AS fl_cne, code LIKE '%CPROU%' AS fl_cprou,
        CASE WHEN ward <> 'AUT' THEN code LIKE '%SL%' END AS fl_sl,
        code LIKE '%F' AS fl_femme,
        code LIKE '%MF' OR code LIKE '%MH' OR regexp_matches(code, 'UHSAM|UHSIM|EPM') AS fl_mineur,
        CASE WHEN ward <> 'AUT' THEN code LIKE 'Q%' OR ward = 'SAS' END AS fl_cp
    FROM (SELECT *, cd_categ_admin AS code, cd_type_quartier AS ward FROM category_parameters)
    WHERE code NOT LIKE '%CNO%' AND code NOT LIKE 'EPSN%' AND code NOT IN ('(ND)', '(NF)', '(NR)')
)
