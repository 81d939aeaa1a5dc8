-- The active terms with the taxa that they suit.
SELECT id_nomenclature, cd_nomenclature, mnemonique, label_default, definition_default, id_type, mnemo_type, source_type,
    list_aggregate(list_sort(list_distinct([s.regne FOR s IN scopes])), 'string_agg', ', ') AS regne,
    list_aggregate(list_sort(list_distinct([s.group2_inpn FOR s IN scopes])), 'string_agg', ', ') AS group2_inpn,
    list_aggregate(list_sort(list_distinct([s.group3_inpn FOR s IN scopes])), 'string_agg', ', ') AS group3_inpn
FROM terms
WHERE active
