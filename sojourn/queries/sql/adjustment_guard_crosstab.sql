-- uses: unit_states
SELECT
    nullif(cd_amenagement_peine, 'NA') AS cd_amenagement_peine,
    count(*) FILTER (cd_amenagement_peine_2 = 'SL') AS n_sl,
    count(*) FILTER (cd_amenagement_peine_2 = 'PE') AS n_pe,
    count(*) FILTER (cd_amenagement_peine_2 = 'PSE') AS n_pse,
    count(*) FILTER (cd_amenagement_peine_2 = 'SEFIP') AS n_sefip,
    count(*) FILTER (cd_amenagement_peine_2 = 'PSEM') AS n_psem,
    count(*) FILTER (cd_amenagement_peine_2 = 'DDSE') AS n_ddse,
    count(*) FILTER (cd_amenagement_peine_2 = 'DDSEAM') AS n_ddseam,
    count(*) FILTER (cd_amenagement_peine_2 IS NULL) AS n_none
FROM unit_states
GROUP BY 1
