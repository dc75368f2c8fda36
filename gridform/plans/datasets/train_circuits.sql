-- uses: split_rows
SELECT circuit_name, (row_number() OVER (ORDER BY circuit_name) - 1)::INT AS circuit_slot
FROM (SELECT DISTINCT circuit_name FROM split_rows WHERE split = 'train')
