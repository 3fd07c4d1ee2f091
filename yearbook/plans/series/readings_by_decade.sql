-- The sorted readings whose quartiles approx_indicator_quartiles estimates.
SELECT code, year // 10 * 10 AS decade, list(value ORDER BY value) AS readings
FROM observations WHERE isfinite(value) AND year BETWEEN 1960 AND 2025 GROUP BY ALL
