"""Film catalog pipelines: cleaning, exploding list columns and applying incremental updates."""
