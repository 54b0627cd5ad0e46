-- One row per poll, device and channel; channel -1 stands for a device without any.
SELECT * EXCLUDE (device, elements, element, number), coalesce(number, -1)::INTEGER AS channel,
    CASE WHEN json_type(element, '$.created') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.created' AS BIGINT) END AS created,
    CASE WHEN json_type(element, '$.wattHours.today') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.wattHours.today' AS BIGINT) END AS today,
    CASE WHEN json_type(element, '$.watts.now') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.watts.now' AS BIGINT) END AS watts_now,
    CASE WHEN json_type(element, '$.lifetime.joulesProduced') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lifetime.joulesProduced' AS BIGINT) END AS lifetime_joules,
    CASE WHEN json_type(element, '$.lastReading.flags_hex') = 'VARCHAR'
        THEN element ->> '$.lastReading.flags_hex' END AS flags_hex,
    CASE WHEN json_type(element, '$.lastReading.acCurrentINmA') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.acCurrentINmA' AS BIGINT) END AS renamed_current,
    CASE WHEN json_type(element, '$.lastReading.endDate') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.endDate' AS BIGINT) END AS endDate,
    CASE WHEN json_type(element, '$.lastReading.duration') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.duration' AS BIGINT) END AS duration,
    CASE WHEN json_type(element, '$.lastReading.joulesProduced') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.joulesProduced' AS BIGINT) END AS joulesProduced,
    CASE WHEN json_type(element, '$.lastReading.acVoltageINmV') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.acVoltageINmV' AS BIGINT) END AS acVoltageINmV,
    CASE WHEN json_type(element, '$.lastReading.acCurrentInmA') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.acCurrentInmA' AS BIGINT) END AS acCurrentInmA,
    CASE WHEN json_type(element, '$.lastReading.dcVoltageINmV') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.dcVoltageINmV' AS BIGINT) END AS dcVoltageINmV,
    CASE WHEN json_type(element, '$.lastReading.dcCurrentINmA') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.dcCurrentINmA' AS BIGINT) END AS dcCurrentINmA,
    CASE WHEN json_type(element, '$.lastReading.acFrequencyINmHz') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.acFrequencyINmHz' AS BIGINT) END
        AS acFrequencyINmHz,
    CASE WHEN json_type(element, '$.lastReading.channelTemp') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.channelTemp' AS BIGINT) END AS channelTemp,
    CASE WHEN json_type(element, '$.lastReading.pwrConvErrSecs') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.pwrConvErrSecs' AS BIGINT) END AS pwrConvErrSecs,
    CASE WHEN json_type(element, '$.lastReading.pwrConvMaxErrCycles') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.pwrConvMaxErrCycles' AS BIGINT) END
        AS pwrConvMaxErrCycles,
    CASE WHEN json_type(element, '$.lastReading.eid') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.eid' AS BIGINT) END AS eid,
    CASE WHEN json_type(element, '$.lastReading.interval_type') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.interval_type' AS BIGINT) END AS interval_type,
    CASE WHEN json_type(element, '$.lastReading.joulesUsed') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.joulesUsed' AS BIGINT) END AS joulesUsed,
    CASE WHEN json_type(element, '$.lastReading.leadingVArs') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.leadingVArs' AS BIGINT) END AS leadingVArs,
    CASE WHEN json_type(element, '$.lastReading.laggingVArs') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.laggingVArs' AS BIGINT) END AS laggingVArs,
    CASE WHEN json_type(element, '$.lastReading.l1NAcVoltageInmV') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.l1NAcVoltageInmV' AS BIGINT) END
        AS l1NAcVoltageInmV,
    CASE WHEN json_type(element, '$.lastReading.l2NAcVoltageInmV') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.l2NAcVoltageInmV' AS BIGINT) END
        AS l2NAcVoltageInmV,
    CASE WHEN json_type(element, '$.lastReading.l3NAcVoltageInmV') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.l3NAcVoltageInmV' AS BIGINT) END
        AS l3NAcVoltageInmV,
    CASE WHEN json_type(element, '$.lastReading.rssi') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.rssi' AS BIGINT) END AS rssi,
    CASE WHEN json_type(element, '$.lastReading.issi') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.lastReading.issi' AS BIGINT) END AS issi
FROM (
    SELECT *, unnest(CASE WHEN len(elements) > 0 THEN elements ELSE [NULL] END) AS element,
        unnest(range(len(elements))) AS number
    FROM (SELECT *, json_extract(device, '$.channels[*]') AS elements FROM devices)
)
