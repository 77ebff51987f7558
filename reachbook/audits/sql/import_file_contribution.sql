WITH listings AS (
    SELECT *, row_number() OVER pair = 1 AS kept, first_value(file_no) OVER pair AS kept_file,
           first_value(name) OVER pair AS kept_name
    FROM import_rows
    WINDOW pair AS (PARTITION BY phone_number, id ORDER BY file_no, line_no)
)
SELECT file_no, count(*) AS listed_rows,
       count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (NOT kept AND kept_file = file_no) AS repeats_within,
       count(*) FILTER (kept_file < file_no) AS repeats_earlier,
       count(*) FILTER (name IS DISTINCT FROM kept_name) AS changed_names,
       (sum(kept_rows) OVER (ORDER BY file_no))::BIGINT AS roster_size
FROM listings
GROUP BY file_no
