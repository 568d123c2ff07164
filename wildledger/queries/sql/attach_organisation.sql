SELECT source_id, id_structure, organisme FROM accounts WHERE has_organisation
