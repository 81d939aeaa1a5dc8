-- The distinct lines of each workbook.
SELECT workbook, count(DISTINCT line_no) AS n_lines, min(line_no) AS first_line, max(line_no) AS last_line,
    count(DISTINCT nullif(lower(trim(taxon_name, ' ')), '')) AS n_taxon_names
FROM inventory_sheets
GROUP BY workbook
