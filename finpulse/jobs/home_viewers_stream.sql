-- Final viewer set of the stream: distinct Home-screen viewers, 16 May to 15 June 2022 (UTC).
SELECT DISTINCT CASE WHEN json_valid(context.traits) THEN json_extract_string(context.traits, '$.userId') END AS user_id FROM app_events
  WHERE name = 'Home' AND TRY_CAST(dt AS BIGINT) IS NOT NULL
    AND CAST(to_timestamp(TRY_CAST(dt AS BIGINT) // 1000) AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2022-05-16' AND DATE '2022-06-15'
