-- The header check and line counts of every trip file.
SELECT
    layout,
    file_name,
    header_ok,
    count(*) FILTER (line_no <> 1 AND is_blank) AS blank_lines,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND len(texts) < len(split(header, ','))) AS short_lines,
    count(*) FILTER (is_data AND len(texts) > len(split(header, ','))) AS long_lines
FROM $csv_fields
WHERE layout <> 'lookup'
GROUP BY ALL
