WITH envelopes AS (
    SELECT batch_id, received_at, unnest(envelopes) AS envelope,
        CAST(generate_subscripts(envelopes, 1) - 1 AS INTEGER) AS envelope_index
    FROM (SELECT DISTINCT * FROM ingest_batches)
), documents AS (
    -- Of a repeated key the last value counts, where DuckDB would read the first.
    SELECT *, (
        SELECT to_json(map(list(key), list(value)))
        FROM (
            SELECT key, last(value ORDER BY id) AS value
            FROM json_each(if(json_valid(envelope), envelope, NULL))
            WHERE key IS NOT NULL
            GROUP BY key
        )
    ) AS document
    FROM envelopes
), digits AS (
    SELECT *,
        regexp_replace(lower(replace(document ->> 'event_id', '-', '')), '^\{(.*)\}$', '\1')
            AS event_hex,
        regexp_replace(lower(replace(document ->> 'tenant_id', '-', '')), '^\{(.*)\}$', '\1')
            AS tenant_hex
    FROM documents
), parsed AS (
    SELECT batch_id, received_at, envelope_index,
        CAST(TRY_CAST(regexp_extract(event_hex, '^[0-9a-f]{32}$') AS UUID) AS TEXT) AS event_id,
        CAST(TRY_CAST(regexp_extract(tenant_hex, '^[0-9a-f]{32}$') AS UUID) AS TEXT) AS tenant_id,
        document ->> 'user_id' AS user_id, document ->> 'event_name' AS event_name,
        regexp_extract(
            document ->> 'event_time',
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$',
            ['clock', 'zone']
        ) AS written,
        TRY_CAST(written['clock'] || coalesce(nullif(written['zone'], ''), 'Z') AS TIMESTAMPTZ)
            AS event_time
    FROM digits
), checked AS (
    SELECT *, coalesce(
        user_id IS NOT NULL AND NOT regexp_full_match(event_name, ' *')
        AND event_time BETWEEN received_at - INTERVAL 2160 HOURS AND received_at + INTERVAL 1 HOUR
        AND tenant_id IN (SELECT tenant_id FROM tenants WHERE is_active),
        false
    ) AS is_valid
    FROM parsed
)
SELECT batch_id, envelope_index, event_id, CASE
    WHEN event_id IS NULL OR tenant_id IS NULL THEN 'rejected'
    WHEN event_id IN (SELECT event_id FROM event_dedup) THEN 'skipped'
    WHEN bool_or(is_valid) OVER earlier THEN 'skipped'
    WHEN NOT is_valid THEN 'rejected'
    WHEN EXISTS (FROM events_hot e WHERE e.event_id = c.event_id AND e.event_time = c.event_time)
        THEN 'skipped'
    ELSE 'inserted'
END AS outcome
FROM checked c
WINDOW earlier AS (
    PARTITION BY event_id ORDER BY received_at, batch_id, event_time NULLS LAST, envelope_index
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
