-- uses: normalize_catalog_lists
SELECT id AS movie_id, name AS genre FROM normalize_catalog_lists WHERE list_name = 'genres'
