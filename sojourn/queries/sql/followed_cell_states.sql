-- uses: eligibility_followup_job
SELECT
    id_situ_penit, nm_ecrou_init,
    if(cd_etablissement IN ('NA', '(ND)', '(NF)', '(NR)'), NULL, cd_etablissement)
        AS cd_etablissement,
    id_ugc_ref, state_date AS date_situ_ugc
FROM dated_custody
WHERE id_ugc_ref > -3 AND nm_ecrou_init IN (
    SELECT nm_ecrou_init FROM eligibility_followup_job WHERE NOT amenagement_mse)
