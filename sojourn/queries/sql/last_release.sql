SELECT DISTINCT
    id_mouvement,
    nm_ecrou_init,
    dt_mouvement_reel::DATE AS dt_leveecr,
    cd_motif_mouvement,
    starts_with(cd_motif_mouvement, 'LC') AND cd_motif_mouvement <> 'LCTRT' AS leveecr_lc
FROM movements
WHERE tp_source = 'GENESIS' AND cd_type_mouvement = 'LIB' AND cd_nature_mouvement = 'LEVECR'
  AND nm_ecrou_init IS NOT NULL
QUALIFY dt_mouvement_reel::DATE = max(dt_mouvement_reel::DATE) OVER (PARTITION BY nm_ecrou_init)
