-- uses: housed_days, unit_rows
SELECT *, id_situ_penit IN (SELECT id_situ_penit FROM unit_rows) AS in_unit FROM housed_days
