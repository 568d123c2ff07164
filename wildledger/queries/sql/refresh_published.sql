SELECT identifiant_permanent, cd_ref, date_debut, geom FROM observations WHERE sensi_niveau = '0'
