-- uses: merged_cells, wiki_cells, field_aliases
SELECT winner.field, winner.source_key AS winning_key, loser.field AS losing_key,
       count(*) AS n_records,
       count(*) FILTER (winner.cell <> loser.cell) AS n_different,
       count(*) FILTER (winner.kind = 'null' AND loser.kind <> 'null') AS n_erased
FROM merged_cells AS winner
JOIN field_aliases AS a ON a.field = winner.field AND a.source_key <> winner.source_key
JOIN wiki_cells AS loser ON loser.record_no = winner.record_no AND loser.field = a.source_key
GROUP BY ALL
