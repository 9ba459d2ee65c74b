SELECT document_id, doc IS NOT NULL AS is_readable,
       coalesce(len(json_extract(doc, '$.included[*]')), 0)::INT AS n_series,
       coalesce(len(json_extract(doc, '$.included[*].attributes.values[*]')), 0)::INT AS n_readings
FROM (
    SELECT document_id, ${payload_object} AS doc
    FROM (SELECT document_id, body AS payload FROM demand_documents)
)
