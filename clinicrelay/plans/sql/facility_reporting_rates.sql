WITH months AS (
    SELECT date_trunc('month', received_at)::DATE AS month_start,
        list(DISTINCT facility_code) AS codes
    FROM ledger_entries
    GROUP BY ALL
), expected AS (
    SELECT month_start, coalesce(province, '(none)') AS province_name,
        coalesce(district, '(none)') AS district_name, list_contains(codes, code) AS has_reported
    FROM listed_facilities, months
    WHERE successor_code IS NULL
)
SELECT month_start,
    CASE grouping(province_name, district_name)
        WHEN 0 THEN 'district' WHEN 1 THEN 'province' ELSE 'country'
    END AS area_level,
    coalesce(province_name, '(all)') AS province, coalesce(district_name, '(all)') AS district,
    count(*) AS open_facilities, count(*) FILTER (has_reported) AS reporting,
    reporting / open_facilities AS reporting_rate
FROM expected
GROUP BY month_start, ROLLUP (province_name, district_name)
