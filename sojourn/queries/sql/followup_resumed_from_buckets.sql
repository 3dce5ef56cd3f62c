-- uses: eligibility_followup_job
-- Neither a restart nor the layout of the stored tables changes a row.
SELECT * FROM eligibility_followup_job
