SELECT feed, file_name, count(*) AS line_count,
    count(*) FILTER (regexp_full_match(line, '[\x00-\x20]*')) AS blank_lines,
    sum(strlen(line))::BIGINT AS byte_count, max(strlen(line)) AS longest_line
FROM landing_lines
GROUP BY feed, file_name
