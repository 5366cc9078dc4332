"""Models for imputing values still missing after cleaning, and for analyzing user ratings."""
