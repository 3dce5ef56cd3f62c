-- uses: housed_days
SELECT cd_etablissement, on_date, count(*) AS n_files FROM housed_days GROUP BY ALL
