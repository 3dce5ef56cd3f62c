-- uses: cell_categories
SELECT cd_categ_admin, cd_categ_admin_red, count(*) AS n FROM cell_categories GROUP BY ALL
