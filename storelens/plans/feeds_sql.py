"""Reference SQL (DuckDB dialect) for feed jobs whose result SQL can state."""

_OBJECTS = "json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'"

TOPIC_COUNTS = f"""
WITH r AS (SELECT topic FROM feed_messages WHERE {_OBJECTS})
SELECT topic, count(*) AS message_count FROM r GROUP BY topic
UNION ALL SELECT 'ALL', count(*) FROM r
"""

_LANDED = f"""
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM feed_messages),
o AS (SELECT * FROM d WHERE {_OBJECTS})
"""

LATEST_TICKS = _LANDED + """
SELECT kafka_partition, kafka_offset, TRY_CAST(json_extract(payload, '$.price') AS DOUBLE) AS price,
       TRY_CAST(json_extract(payload, '$.change_24h') AS DOUBLE) AS change_24h,
       TRY_CAST(json_extract_string(payload, '$.timestamp') AS TIMESTAMP) AS event_timestamp
FROM o WHERE topic = 'bitcoin'
ORDER BY event_timestamp DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC LIMIT 10
"""

LATEST_NEWS = _LANDED + """
SELECT kafka_partition, kafka_offset, json_extract_string(payload, '$.headline') AS headline,
       json_extract_string(payload, '$.source_name') AS source_name,
       TRY_CAST(regexp_replace(replace(json_extract_string(payload, '$.published_at'), 'T', ' '), 'Z$', '') AS TIMESTAMP)
         AS published_at,
       TRY_CAST(json_extract_string(payload, '$.timestamp') AS TIMESTAMP) AS event_timestamp
FROM o WHERE topic = 'news'
ORDER BY event_timestamp DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC LIMIT 5
"""

REFRESH_NEWS_MODEL = _LANDED + """,
n AS (
  SELECT kafka_partition, kafka_offset, broker_ts::DATE AS day,
         json_extract_string(payload, '$.headline') AS headline,
         json_extract_string(payload, '$.description') AS description,
         json_extract_string(payload, '$.source_name') AS source_name,
         json_extract_string(payload, '$.category') AS category,
         CASE WHEN json_type(payload::JSON, '$.word_count') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(payload, '$.word_count') AS BIGINT) END AS word_count,
         TRY_CAST(regexp_replace(replace(json_extract_string(payload, '$.published_at'), 'T', ' '), 'Z$', '') AS TIMESTAMP)
           AS published_at,
         TRY_CAST(json_extract_string(payload, '$.timestamp') AS TIMESTAMP) AS event_timestamp
  FROM o WHERE topic = 'news'),
v AS (SELECT *, coalesce(trim(headline) <> '' AND trim(source_name) <> '' AND published_at IS NOT NULL, false) AS valid
      FROM n),
pd AS (SELECT day, count(*) FILTER (WHERE valid) AS nv, max(event_timestamp) FILTER (WHERE valid) AS vmax FROM v GROUP BY day),
m AS (SELECT day,
             coalesce(sum(nv) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS is_first,
             max(vmax) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM pd),
t AS (SELECT v.* FROM v JOIN m ON v.day = m.day
      WHERE v.valid AND (m.is_first OR coalesce(v.event_timestamp > m.mark, false)))
SELECT kafka_partition, kafka_offset, headline, source_name, category, word_count, published_at, event_timestamp,
       CASE WHEN word_count >= 10 THEN 'DETAILED' WHEN word_count >= 5 THEN 'MODERATE' ELSE 'BRIEF' END
         AS headline_length_category,
       event_timestamp::DATE AS news_date, hour(event_timestamp)::INTEGER AS news_hour,
       dayofweek(event_timestamp)::INTEGER AS day_of_week,
       date_diff('minute', date_trunc('minute', published_at), date_trunc('minute', event_timestamp)) AS processing_delay_minutes,
       coalesce(upper(headline) LIKE '%BITCOIN%', false) OR coalesce(upper(headline) LIKE '%CRYPTO%', false)
         OR coalesce(upper(description) LIKE '%BITCOIN%', false) OR coalesce(upper(description) LIKE '%CRYPTO%', false)
         AS explicit_crypto_mention,
       CASE WHEN upper(source_name) LIKE '%BBC%' OR upper(source_name) LIKE '%CNN%' THEN 'BROADCAST'
            WHEN upper(source_name) LIKE '%REUTERS%' THEN 'WIRE_SERVICE' ELSE 'OTHER' END AS source_category,
       true AS is_valid_record
FROM t
"""

NEWS_BY_CATEGORY = f"""
WITH r AS ({REFRESH_NEWS_MODEL})
SELECT category, count(*) AS article_count, avg(word_count) AS avg_word_count FROM r GROUP BY 1
ORDER BY article_count DESC
"""

FEED_REJECTS = """
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM feed_messages)
SELECT topic, kafka_partition, kafka_offset, payload,
       CASE WHEN topic NOT IN ('bitcoin', 'news') THEN 'unknown_topic' ELSE 'bad_json' END AS reason
FROM d WHERE topic NOT IN ('bitcoin', 'news')
   OR coalesce(json_type((CASE WHEN json_valid(payload) THEN payload END)::JSON), '') <> 'OBJECT'
"""

PUBLISH_API_EVENTS = """
WITH ok AS (SELECT fetched_at, endpoint, CASE WHEN json_valid(body) THEN body::JSON END AS b
            FROM api_responses WHERE status_code = 200),
t AS (SELECT fetched_at, 'bitcoin' AS source, TRY_CAST(json_extract(b, '$.bitcoin.usd') AS DOUBLE) AS price,
             TRY_CAST(json_extract(b, '$.bitcoin.usd_24h_change') AS DOUBLE) AS change_24h
      FROM ok WHERE endpoint = 'price'),
a AS (SELECT fetched_at, json_extract_string(b, '$.articles[0].title') AS title,
             json_extract_string(b, '$.articles[0].description') AS d,
             json_extract_string(b, '$.articles[0].source.name') AS source_name,
             json_extract_string(b, '$.articles[0].url') AS url,
             json_extract_string(b, '$.articles[0].publishedAt') AS published_at
      FROM ok WHERE endpoint = 'news' AND coalesce(json_type(b, '$.articles[0]'), 'NULL') <> 'NULL')
SELECT fetched_at, source, price, change_24h, NULL AS headline, NULL AS description, NULL AS category,
       NULL AS source_name, NULL AS url, NULL AS published_at, NULL::BIGINT AS word_count,
       NULL::BOOLEAN AS has_crypto_mention FROM t
UNION ALL
SELECT fetched_at, 'news', NULL, NULL, title, coalesce(substring(d, 1, 200), 'No description available'), 'business',
       source_name, url, published_at, len(regexp_extract_all(coalesce(d, ''), '\\S+'))::BIGINT,
       lower(coalesce(title, '') || ' ' || coalesce(d, '')) LIKE '%crypto%'
FROM a
"""
