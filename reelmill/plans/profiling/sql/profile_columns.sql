-- uses: column_statistics
SELECT table_name, column_name, column_no, data_type, n_rows, n_values - n_nan AS n_filled, n_empty,
       (n_rows - n_filled) / nullif(n_rows, 0) AS null_share
FROM column_statistics
