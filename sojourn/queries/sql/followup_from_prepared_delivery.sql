-- uses: eligibility_followup_job
-- Storing the extracts in buckets changes no row.
SELECT * FROM eligibility_followup_job
