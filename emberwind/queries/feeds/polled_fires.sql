-- Every feature of the polled fire pages, with its exact time of discovery.
SELECT request_id, page_offset, position, city, fetched_at,
    TRY_CAST(a ->> 'attr_FireDiscoveryDateTime' AS BIGINT) AS discovered_ms,
    epoch_ms(if(discovered_ms BETWEEN -62135596800000 AND 253402300799999,
        nullif(discovered_ms, 0), NULL))::DATE AS fire_date,
    coalesce(nullif(a ->> 'attr_IncidentName', ''), a ->> 'poly_IncidentName') AS incident_name,
    (a ->> 'attr_CalculatedAcres')::DOUBLE AS acres, a ->> 'attr_POOResponsibleAgency' AS agency,
    a ->> 'attr_FireBehaviorGeneral' AS fire_behavior,
    a ->> 'attr_IncidentTypeCategory' AS incident_type
FROM ${page_features}
WHERE feed_table = 'fire_current_pages'
