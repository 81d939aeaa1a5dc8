-- The blank term cells and what fills them.
SELECT fid, column_name, default_id AS id_nomenclature FROM @term_cells AS cell WHERE cell.id_nomenclature IS NULL
