"""Infobox keys, aliases and column mappings used by the wiki jobs."""

# A page is a film if it has a director and a title link, and no episode count.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Keys that hold a title in another language, script or romanisation.
ALT_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune–Reischauer",
    "McCune-Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)
ALT_TITLES = "alt_titles"

# Maps each canonical key to its aliases, highest priority first. Any alias takes precedence over the key itself.
ALIASES = {
    "Composer(s)": ("Theme music composer", "Music by"),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release date": ("Released", "Release Date", "Original release"),
    "Running time": ("Length",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
}

# Map each column of the cleaned table to its canonical source key.
STRING_COLUMNS = {"url": "url", "imdb_link": "imdb_link", "title": "title"}
PARSED_COLUMNS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}
LIST_COLUMNS = {
    "language": "Language",
    "country": "Country",
    "production_companies": "Production company(s)",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
STANDARD_COLUMNS = STRING_COLUMNS | PARSED_COLUMNS | LIST_COLUMNS


def expand_aliases(*keys: str) -> list[str]:
    """Expand each canonical key to its aliases followed by the key itself, in priority order."""
    return [name for key in keys for name in (*ALIASES.get(key, ()), key)]
