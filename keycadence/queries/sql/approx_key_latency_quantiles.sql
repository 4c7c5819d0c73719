WITH periods AS (
    SELECT key, period, count(*) AS entries, list_sort(list(time_to_type_ms)) AS latencies
    FROM (SELECT *, unnest([left(date, 7), 'all']) AS period FROM ${dated_key_rows})
    WHERE time_to_type_ms IS NOT NULL
    GROUP BY ALL
)
SELECT key, period, entries,
       latencies[(entries * 50 + 99) // 100] AS p50_latency,
       latencies[(entries * 95 + 99) // 100] AS p95_latency,
       latencies[(entries * 99 + 99) // 100] AS p99_latency
FROM periods
