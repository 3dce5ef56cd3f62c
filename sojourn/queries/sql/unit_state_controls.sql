-- uses: unit_states
SELECT top_detention, top_heberge, amenagement, count(*) AS n FROM unit_states GROUP BY ALL
