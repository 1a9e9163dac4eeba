-- The readable timestamp of the JSON value `state`.
TRY_CAST(
    regexp_extract(state ->> '$.timestamp', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d.*')
    || if(regexp_matches(state ->> '$.timestamp', '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ
) AT TIME ZONE 'UTC'
