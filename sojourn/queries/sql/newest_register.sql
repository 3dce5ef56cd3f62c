SELECT * FROM lscpd_register
WHERE nom_fichier = (
    SELECT max(nom_fichier) FROM lscpd_register WHERE starts_with(nom_fichier, 'LSCPD_Détenus_'))
