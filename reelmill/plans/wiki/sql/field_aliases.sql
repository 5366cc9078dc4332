-- Each canonical key's spellings in order of priority.
SELECT field, unnest(spellings) AS source_key, generate_subscripts(spellings, 1) AS priority
FROM (VALUES
    ('Composer(s)', ['Theme music composer', 'Music by', 'Composer(s)']),
    ('Country', ['Country of origin', 'Country']),
    ('Director', ['Directed by', 'Director']),
    ('Distributor', ['Distributed by', 'Distributor']),
    ('Editor(s)', ['Edited by', 'Editor(s)']),
    ('Producer(s)', ['Producer', 'Produced by', 'Producer(s)']),
    ('Production company(s)', ['Productioncompany ', 'Productioncompanies ', 'Production company(s)']),
    ('Release date', ['Released', 'Release Date', 'Original release', 'Release date']),
    ('Running time', ['Length', 'Running time']),
    ('Writer(s)', ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by', 'Writer(s)'])
) AS t (field, spellings)
