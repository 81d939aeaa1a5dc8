-- The cells with a withdrawn term, and the default that replaces it.
SELECT fid, column_name, id_nomenclature AS old_id, default_id FROM @term_cells JOIN terms USING (id_nomenclature) WHERE withdrawn
