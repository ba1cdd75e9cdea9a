-- The listing table's row count and whether it has rows.
SELECT 'courses' AS table_name, count(*) AS row_count, count(*) > 0 AS ok FROM courses
