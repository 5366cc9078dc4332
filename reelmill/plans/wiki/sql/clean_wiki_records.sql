-- uses: select_film_records, merged_cells, parse_money_text, parse_release_dates, parse_running_times
WITH wide AS (
    SELECT record_no,
           max(raw_text) FILTER (field = 'url' AND kind = 'string') AS url,
           max(raw_text) FILTER (field = 'title' AND kind = 'string') AS title,
           max(items) FILTER (field = 'Language') AS language,
           max(items) FILTER (field = 'Country') AS country,
           max(items) FILTER (field = 'Production company(s)') AS production_companies,
           max(items) FILTER (field = 'Distributor') AS distributor,
           max(items) FILTER (field = 'Producer(s)') AS producers,
           max(items) FILTER (field = 'Director') AS director,
           max(items) FILTER (field = 'Starring') AS starring,
           max(items) FILTER (field = 'Cinematography') AS cinematography,
           max(items) FILTER (field = 'Editor(s)') AS editors,
           max(items) FILTER (field = 'Writer(s)') AS writers,
           max(items) FILTER (field = 'Composer(s)') AS composers,
           max(items) FILTER (field = 'Based on') AS based_on
    FROM merged_cells
    GROUP BY record_no
), money AS (
    SELECT record_no, max(amount) FILTER (field = 'Box office') AS box_office,
           max(amount) FILTER (field = 'Budget') AS budget
    FROM parse_money_text
    GROUP BY record_no
)
SELECT record_no, imdb_id, url, imdb_link, title, box_office, budget, release_date, running_time,
       wide.* EXCLUDE (record_no, url, title)
FROM select_film_records
JOIN wide USING (record_no)
LEFT JOIN money USING (record_no)
LEFT JOIN parse_release_dates USING (record_no)
LEFT JOIN parse_running_times USING (record_no)
