SELECT id_personne, nom, prenom, email, id_structure FROM src_people
