-- uses: reconcile_sources, counts_by_value
SELECT m.*, coalesce(COLUMNS('^rating_\d_\d$'), 0)
FROM reconcile_sources AS m LEFT JOIN counts_by_value ON movie_id = kaggle_id
