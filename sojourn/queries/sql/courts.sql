SELECT
    format('{:0>8}', nullif(n_calc, '')) AS cd_etablissement,
    format('{:0>8}', nullif(n_calc_tgi, '')) AS cd_tgi,
    nullif(lb_tgi, '') AS lb_tgi,
    CASE WHEN regexp_full_match(distance_km, '[0-9]+(,[0-9]+)?')
         THEN replace(distance_km, ',', '.')::DOUBLE END AS distance_km
FROM court_map
