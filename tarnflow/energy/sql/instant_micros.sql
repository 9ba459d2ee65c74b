-- The instant that `timestamp_origen` names in RFC 3339, in microseconds, else null.
CASE WHEN regexp_full_match(
         timestamp_origen,
         '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
     THEN epoch_us(try_cast(timestamp_origen AS TIMESTAMPTZ)) END
