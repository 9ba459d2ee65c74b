-- Every element of every series of the demand documents, as a typed reading.
WITH documents AS (
    SELECT document_id, json_extract(${payload_object}, '$.included[*]') AS included
    FROM (SELECT document_id, body AS payload FROM demand_documents)
), series AS (
    SELECT document_id, generate_subscripts(included, 1)::INT AS series_no,
           unnest(included) -> '$.attributes' AS attributes
    FROM documents
), elements AS (
    SELECT document_id, series_no, attributes -> '$.title' AS title,
           generate_subscripts(json_extract(attributes, '$.values[*]'), 1)::INT AS value_no,
           unnest(json_extract(attributes, '$.values[*]')) AS element
    FROM series
), payloads AS (
    SELECT document_id, series_no, value_no,
           json_object('tipo', title, 'valor', element -> '$.value',
                       'timestamp_origen', element -> '$.datetime',
                       'porcentaje', element -> '$.percentage')::VARCHAR AS payload
    FROM elements
)
SELECT * EXCLUDE (payload, doc) FROM (${payload_readings})
