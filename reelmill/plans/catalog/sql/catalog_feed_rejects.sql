-- uses: catalog_feed_records, catalog_entries
SELECT line_no, r.exported_at, csv_text,
       CASE WHEN malformed THEN 'malformed' WHEN r.exported_at IS NULL THEN 'no_export_time'
            WHEN id IS NULL THEN 'no_id' WHEN adult IN ('True', 'False') THEN 'bad_value' ELSE 'bad_flag' END AS reason
FROM catalog_feed_records AS r JOIN catalog_feed USING (line_no) ANTI JOIN catalog_entries USING (line_no)
